"""Check the raw exports for data quality issues that harmonization would hide."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.text import quoted, strip
from caseloom.operators.checks import get_check_failures, type_checks
from caseloom.operators.columns import nullify_missing_values, union_by_name
from caseloom.operators.joins import left_join
from caseloom.operators.summaries import summarize_columns
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.schemas import REGISTRY_TABLE
from caseloom.sources.workspace import checkpoint, create_literal_df


class RelationshipKey(NamedTuple):
    """One side of a foreign key relationship: an export's key column, with an optional row filter and trimming."""

    export: str
    column: str
    rows: str = "true"
    stripped: bool = False


_CORE_RECORD = RelationshipKey("core_patients", "record_id")
_RMS_PATIENT = RelationshipKey("rms_clinical", "patient_usi")
_PROCEDURE, _SAMPLE = (
    RelationshipKey("specimens", "item_id", f"kind = '{kind}'")
    for kind in ("procedure", "sample")
)

# All foreign key relationships between exports, as (child, parent) pairs.
FOREIGN_KEYS = {
    "procedure": (
        RelationshipKey("specimens", "parent_id", "kind = 'procedure'"),
        RelationshipKey("pdx_patients", "patient_id"),
    ),
    "sample": (
        RelationshipKey("specimens", "parent_id", "kind = 'sample'"),
        _PROCEDURE,
    ),
    "biospecimen": (
        RelationshipKey("specimens", "parent_id", "kind = 'biospecimen'"),
        _CORE_RECORD,
    ),
    "pdx_image": (
        RelationshipKey("path_images", "owner_id", "source_name = 'pdx'"),
        _SAMPLE,
    ),
    "core_image": (
        RelationshipKey("path_images", "owner_id", "source_name = 'core'"),
        _CORE_RECORD,
    ),
    "rms_image": (
        RelationshipKey(
            "path_images", "owner_id", "source_name = 'rms'", stripped=True
        ),
        _RMS_PATIENT,
    ),
    "visit": (
        RelationshipKey("gct_visits", "patient_id"),
        RelationshipKey("gct_patients", "patient_id"),
    ),
    "event": (
        RelationshipKey("rms_events", "patient_usi", stripped=True),
        _RMS_PATIENT,
    ),
}


def check_dictionary_columns(
    spark: SparkSession,
    input_folder: InputFolders,
    export: str = "core_patients",
    target_table: str = REGISTRY_TABLE,
) -> DataFrame:
    """List export columns missing from the target table's schema, and how many values each would lose."""
    exports = Exports(spark, input_folder)
    export_df = nullify_missing_values(exports.as_delivered(export))
    target_columns = exports.dictionary.names(target_table=target_table)
    dictionary_columns = exports.dictionary.names()
    return summarize_columns(
        export_df,
        [name for name in export_df.columns if name not in target_columns],
        lambda name: {
            "n_filled": F.count(quoted(name)),
            "listed_elsewhere": F.lit(name in dictionary_columns),
        },
    )


def check_dictionary_types(
    spark: SparkSession, input_folder: InputFolders, target_table: str = REGISTRY_TABLE
) -> DataFrame:
    """List string values in the core export that cannot be cast to the target table's declared numeric type."""
    exports = Exports(spark, input_folder)
    core = exports.read("core_patients")
    checks = type_checks(core, exports.dictionary.schema(target_table))
    cast_failures = get_check_failures(
        core, checks, keep=["row_no", "record_id", "source_file"]
    )
    return cast_failures.select(
        "row_no", "column_name", "record_id", "source_file", "bad_value"
    )


def check_one_to_one_ids(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """List pairs of registry ID and hospital person number (``upi``) that violate a one-to-one mapping."""
    core = (
        Exports(spark, input_folder)
        .read("core_patients")
        .dropna(subset=["system_patient_id", "upi"])
    )
    id_pairs = checkpoint(
        core.groupBy("system_patient_id", "upi").agg(
            F.count("*").alias("n_rows"), F.min("row_no").alias("first_row")
        )
    )
    pairs_with_counts = id_pairs
    for key, count_column in (("system_patient_id", "n_upis"), ("upi", "n_ids")):
        pairs_with_counts = left_join(
            pairs_with_counts,
            id_pairs.groupBy(key).agg(F.count("*").alias(count_column)),
            key,
        )
    return pairs_with_counts.filter("n_upis > 1 OR n_ids > 1").select(
        "system_patient_id", "upi", "n_upis", "n_ids", "n_rows", "first_row"
    )


def _extract_relationship_keys(exports: Exports, export: str) -> DataFrame:
    """Extract each row's child and parent keys for every relationship it belongs to, reading the export once."""

    def build_key_struct(
        relationship: str, side: RelationshipKey, is_child: bool
    ) -> Column:
        key = strip(side.column) if side.stripped else F.col(side.column)
        return F.when(
            F.expr(side.rows),
            F.struct(F.lit(relationship), key.alias("key"), F.lit(is_child)),
        )

    key_specs = [
        (relationship, side, side is child)
        for relationship, (child, parent) in FOREIGN_KEYS.items()
        for side in (child, parent)
    ]
    keys = exports.read(export).select(
        F.inline(
            F.array(
                *(
                    build_key_struct(*spec)
                    for spec in key_specs
                    if spec[1].export == export
                )
            )
        )
    )
    return keys.toDF("link", "key", "is_child").filter(F.isnotnull("link"))


def check_references(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Check referential integrity: per foreign key, count child rows with a null key or zero, one or multiple parents.

    Children and parents are counted by key in a single aggregation, so no join is needed.
    """
    exports = Exports(spark, input_folder)
    export_names = sorted(
        {side.export for sides in FOREIGN_KEYS.values() for side in sides}
    )
    relationships_df = create_literal_df(
        spark, [(relationship,) for relationship in FOREIGN_KEYS], "link string"
    )
    key_counts = (
        union_by_name(
            [
                relationships_df,
                *(
                    _extract_relationship_keys(exports, export)
                    for export in export_names
                ),
            ]
        )
        .groupBy("link", "key")
        .agg(
            F.expr("count_if(is_child) AS n"),
            F.expr("count_if(NOT is_child) AS parents"),
        )
    )
    metric_conditions = {
        "n_children": "true",
        "n_null": "key IS NULL",
        "n_orphan": "key IS NOT NULL AND parents = 0",
        "n_single": "key IS NOT NULL AND parents = 1",
        "n_multiple": "key IS NOT NULL AND parents > 1",
    }
    return key_counts.groupBy("link").agg(
        *(
            F.expr(f"sum(IF({condition}, n, 0)) AS {name}")
            for name, condition in metric_conditions.items()
        )
    )
