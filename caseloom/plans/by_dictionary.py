"""Tables driven entirely by the rule sheets and data dictionary, so a new source or column needs no code changes."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseloom.functions.text import quoted
from caseloom.operators.checks import (
    RowCheck,
    codebook_checks,
    get_check_failures,
    required_checks,
)
from caseloom.operators.columns import (
    try_cast_field,
    union_by_name,
    with_constants,
    try_cast_columns,
)
from caseloom.operators.duplicates import with_key_count
from caseloom.operators.mapping import apply_rules
from caseloom.plans.stage import RECORDS_TABLE, Release
from caseloom.session import run_concurrently, map_concurrently
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import REGISTRY_TABLE, TEXT
from caseloom.sources.workspace import create_literal_df

# Maps each code sheet to its export and row filter.
EXPORTS_BY_SHEET = {
    "ose": ("ose_clinical", {}),
    "trial": ("rms_clinical", {"cohort": "trial"}),
    "pooled": ("rms_clinical", {"cohort": "pooled"}),
    "core": ("core_patients", {}),
}

_FINDINGS_SCHEMA = (
    "check_name string, column_name string, source_row bigint, bad_value string"
)


def _find_violations(
    aligned_df: DataFrame, exports: Exports, target_table: str
) -> DataFrame:
    """Find invalid codes, missing required values and duplicate primary keys before casting."""
    data_df = aligned_df.drop("source_row")
    checks = codebook_checks(data_df, exports.rules.codebook) + required_checks(
        data_df, exports.dictionary.required
    )
    violation_dfs = [get_check_failures(aligned_df, checks, keep=["source_row"])]
    if key_columns := exports.dictionary.names(
        target_table=target_table, primary_key="Primary"
    ):
        keyed_df = aligned_df.select(
            "source_row", F.struct(*map(quoted, key_columns)).alias("key")
        )
        violation_dfs.append(
            with_constants(
                with_key_count(keyed_df, ["key"], "n").filter("n > 1"), check_name="key"
            )
        )
    return union_by_name(violation_dfs, StructType.fromDDL(_FINDINGS_SCHEMA))


def _find_cast_failures(aligned_df: DataFrame, schema: StructType) -> DataFrame:
    def build_check(field: StructField) -> RowCheck:
        raw_value = F.col(quoted(field.name))
        return RowCheck(
            "type",
            field.name,
            raw_value.isNotNull() & try_cast_field(aligned_df, field).isNull(),
            raw_value,
        )

    return get_check_failures(
        aligned_df,
        [build_check(field) for field in schema if field.dataType != TEXT],
        keep=["source_row"],
    )


def write_target_table(
    output: VersionedOutput,
    df: DataFrame,
    column_mapping: Mapping[str, str],
    exports: Exports,
    target_table: str,
) -> OutputVersion:
    """Write ``df`` conformed to the target table's schema, with ``source_row`` as the first column.

    ``column_mapping`` maps target column names to source column names. Two reports are written with the records:
    ``unreadable`` for cast failures, and ``findings`` for rule violations and 'added' or 'unlisted' columns.
    """
    schema = exports.dictionary.columns(target_table)
    source_columns = {
        name: column_mapping[name] for name in schema.names if name in column_mapping
    }
    aligned_df = df.selectExpr(
        "row_no AS source_row",
        *(
            f"{quoted(source_columns[name]) if name in source_columns else 'string(NULL)'} AS {quoted(name)}"
            for name in schema.names
        ),
    )
    changes = [
        ("added", name, None, None)
        for name in schema.names
        if name not in source_columns
    ]
    new_names = {old: new for new, old in column_mapping.items()}
    changes += [
        ("unlisted", new_names.get(old, old), None, None)
        for old in df.columns
        if old not in source_columns.values()
    ]
    findings_df = create_literal_df(exports.spark, changes, _FINDINGS_SCHEMA).union(
        _find_violations(aligned_df, exports, target_table)
    )
    with output.new_version(
        target_table=target_table, source_columns=source_columns
    ) as version:
        run_concurrently(
            exports.spark,
            partial(version.write, RECORDS_TABLE, try_cast_columns(aligned_df, schema)),
            partial(version.write, "findings", findings_df),
            partial(
                version.write, "unreadable", _find_cast_failures(aligned_df, schema)
            ),
        )
    return version


def _write_harmonized_export(
    release: Release,
    exports: Exports,
    export: str,
    part: Mapping[str, str],
    sheet: str,
    target_table: str,
) -> OutputVersion:
    df = exports.read_whole(export, **part)
    recoded_df = apply_rules(df, exports.rules.code_maps(sheet))
    column_mapping = exports.rules.suppliers(sheet, df.columns)
    return write_target_table(
        release.output(f"{target_table}_from_{sheet}"),
        recoded_df,
        column_mapping,
        exports,
        target_table,
    )


def harmonize_export(
    spark: SparkSession,
    input_folder: InputFolders,
    export: str,
    sheet: str,
    target_table: str = REGISTRY_TABLE,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
    part: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply a rule sheet's recodes and renames to any export, and write it as a table from the data dictionary.

    The only required column is ``row_no``. ``part`` filters the rows, for example {"cohort": "trial"}.
    """
    release = Release(spark, output_folder, run_date)
    exports = Exports(spark, input_folder)
    return _write_harmonized_export(
        release, exports, export, part or {}, sheet, target_table
    ).read(RECORDS_TABLE)


def harmonize_by_sheet(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Harmonize every export that has a code sheet, and return one row per written value with its source column."""
    release = Release(spark, output_folder, run_date)
    exports = Exports(spark, input_folder)
    cell_type = "struct<column_name: string, position: int, source_column: string, text_value: string, number_value: double>"

    def harmonize_and_unpivot(sheet: str) -> DataFrame:
        version = _write_harmonized_export(
            release, exports, *EXPORTS_BY_SHEET[sheet], sheet, REGISTRY_TABLE
        )

        def build_cell(position: int, field: StructField) -> Column:
            value = F.col(quoted(field.name))
            null = F.lit(None)
            metadata = map(
                F.lit,
                (field.name, position, version.facts["source_columns"].get(field.name)),
            )
            return F.struct(
                *metadata, *((value, null) if field.dataType == TEXT else (null, value))
            ).cast(cell_type)

        structs = [
            build_cell(*column)
            for column in enumerate(version.schema(RECORDS_TABLE).fields[1:], start=1)
        ]
        cells = F.inline(F.array(*structs).cast(f"array<{cell_type}>"))
        return version.read(RECORDS_TABLE).select(
            F.lit(sheet).alias("sheet"), "source_row", cells
        )

    return union_by_name(
        map_concurrently(spark, harmonize_and_unpivot, EXPORTS_BY_SHEET)
    )


def align_export(
    spark: SparkSession,
    input_folder: InputFolders,
    export: str,
    target_table: str,
    renames: Mapping[str, str] | None = None,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
    part: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write an export as a table from the data dictionary, without recoding, and return the validation findings."""
    exports, renames = Exports(spark, input_folder), renames or {}
    df = exports.read_whole(export, **(part or {}))
    column_mapping = {
        renames.get(name, name): name
        for name in sorted(df.columns, key=lambda name: name in renames)
    }
    output = Release(spark, output_folder, run_date).output(
        f"{target_table}_from_{export}"
    )
    return write_target_table(output, df, column_mapping, exports, target_table).read(
        "findings"
    )


def build_biobank_table(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the biospecimens as the data dictionary's biobank table, and return the validation findings."""
    renames = {"parent_id": "record_id"}
    part = {"kind": "biospecimen"}
    return align_export(
        spark,
        input_folder,
        "specimens",
        "biobank",
        renames,
        output_folder,
        run_date,
        part,
    )
