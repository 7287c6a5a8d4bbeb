"""The registry's own hospital source. Its records already use the registry's column names, and most have an ID."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseloom.functions.parsing import read_number
from caseloom.functions.text import parent_folder
from caseloom.operators.checks import parse_checks
from caseloom.operators.columns import conform_to_schema, try_cast_columns
from caseloom.operators.duplicates import deduplicate_keep_first
from caseloom.operators.joins import count_by_key, left_join
from caseloom.operators.packing import StringColumnPacker
from caseloom.plans.stage import Source, run_stage, find_unparseable_values
from caseloom.settings import RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.schemas import (
    AGE_COLUMNS,
    DESCRIPTIVE_COLUMNS,
    EXPORT_SCHEMAS,
    REGISTRY_TABLE,
    STAGE_SCHEMA,
    WHOLE,
)
from caseloom.sources.workspace import create_literal_df

# The export's categorical columns.
CODED_COLUMNS = (
    "sex",
    "race",
    "ethnicity",
    "last_vital_status",
    "first_event_type",
    "dx_group",
    "metastasis_diagnosis",
)

# The row_no of a record's first biospecimen with a given image flag. Breaks ties between conflicting flags.
FLAG_ROW = "flag_row"


def _get_image_availability(exports: Exports) -> DataFrame:
    """Return one row per record and distinct biospecimen image flag. The count is null if there are no images."""
    specimens_df = exports.read("specimens", kind="biospecimen").filter(
        F.isnotnull("availability_pathimg")
    )
    flags_df = deduplicate_keep_first(
        specimens_df, ["parent_id", "availability_pathimg"], "row_no"
    )
    counts_df = count_by_key(
        exports.read("path_images", source_name="core"), "owner_id", "n_pathimg"
    )
    # Use a plain join so the downstream join to the records cannot inherit its partitioning and stays splittable.
    return flags_df.toDF("owner_id", "pathimg", FLAG_ROW).join(
        counts_df, "owner_id", "left"
    )


def _join_image_availability(exports: Exports) -> DataFrame:
    export_df = exports.read_whole("core_patients")
    declared_schema = EXPORT_SCHEMAS["core_patients"]
    extra_names = set(get_extra_columns_schema(exports).names) - set(
        declared_schema.names
    )
    extra_fields = (field for field in export_df.schema if field.name in extra_names)
    records_df = conform_to_schema(
        export_df, StructType([*declared_schema, *extra_fields])
    ).withColumns(
        {
            "source_row": F.col("row_no"),
            "source_project": F.lit("core"),
            "source_project_patient_id": F.col("record_id"),
            "data_version": parent_folder("source_file"),
            **{name: read_number(name) for name in AGE_COLUMNS},
        }
    )
    packer = StringColumnPacker(
        [name for name in records_df.columns if name in DESCRIPTIVE_COLUMNS]
    )
    return packer.unpack(
        left_join(
            packer.pack(records_df),
            _get_image_availability(exports),
            {"record_id": "owner_id"},
        )
    )


def get_extra_columns_schema(exports: Exports) -> StructType:
    """Return the data dictionary's registry columns that are not in the standard stage schema."""
    return exports.dictionary.beyond(REGISTRY_TABLE, STAGE_SCHEMA)


def ordered_core_records(exports: Exports) -> DataFrame:
    """Return the records with the data dictionary's extra columns and ``FLAG_ROW``, which makes their order unique."""
    extra_schema = get_extra_columns_schema(exports)
    records_df = try_cast_columns(_join_image_availability(exports), extra_schema)
    return conform_to_schema(
        records_df,
        StructType([*STAGE_SCHEMA, *extra_schema, StructField(FLAG_ROW, WHOLE)]),
    )


def core_records(exports: Exports, run_date: date = RUN_DATE) -> DataFrame:
    """Return the hospital's registry records. ``data_version`` comes from the delivery folder, not ``run_date``."""
    return ordered_core_records(exports).drop(FLAG_ROW)


def _build_reports(exports: Exports) -> dict[str, DataFrame]:
    existing_columns = set(_join_image_availability(exports).columns)
    added_columns = [
        (name,)
        for name in exports.dictionary.names(target_table=REGISTRY_TABLE)
        if name not in existing_columns
    ]
    age_checks = parse_checks("number", AGE_COLUMNS, read_number)
    return {
        "added_columns": create_literal_df(
            exports.spark, added_columns, "column_name string"
        ),
        "unreadable": find_unparseable_values(exports, "core_patients", age_checks),
    }


CORE = Source(
    "core",
    "core_patients",
    "record_id",
    core_records,
    other_exports=("specimens", "path_images"),
    reports=_build_reports,
)


def prepare_core(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Write the hospital's records in the registry schema, with image flags, counts and versions.

    The merge does this automatically; run it separately to inspect a delivery before a release. Only the standard
    columns are returned; the written stage also includes any extra columns from the data dictionary.
    """
    return run_stage(spark, CORE, input_folder, output_folder, run_date).select(
        STAGE_SCHEMA.names
    )
