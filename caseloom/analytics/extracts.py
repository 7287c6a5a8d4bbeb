"""Cohort extracts for data requests and stratified samples for audits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.analytics.cohorts import PATIENT_ID_COLUMN, get_records_with_patient_id
from caseloom.functions.text import strip
from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import inner_join
from caseloom.operators.ordering import number_rows
from caseloom.plans.pdx import get_specimen_links
from caseloom.plans.registry import load_or_build_registry
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.workspace import checkpoint

IMAGED_CHILDREN_WITH_METASTASIS = "metastasis_diagnosis = 'Yes' AND pathimg = 'Yes' AND age_diagnosis >= 0 AND age_diagnosis < 15"


def _get_child_specimens(
    parents: DataFrame, links: DataFrame, parent_key: Column
) -> DataFrame:
    """Join parents to their child specimens on ``key``, returning each child's ID as the new ``key``."""
    children = inner_join(
        links.distinct().withColumn("key", parent_key),
        parents,
        "key",
        match_nulls=False,
    )
    return children.selectExpr(
        "source_project", "item_id AS key", PATIENT_ID_COLUMN
    ).distinct()


def get_slide_files(records: DataFrame, exports: Exports) -> DataFrame:
    """Return the slide files for the patients in ``records``, each with its earliest scan time.

    Tissue bank slides reference samples; other slides reference patients directly. The joins start from
    the patients, so only their specimen hierarchies are traversed and the slides are joined once.
    """
    patients = records.selectExpr(
        "source_project", "source_project_patient_id AS key", PATIENT_ID_COLUMN
    ).distinct()
    donors = patients.filter("source_project = 'pdx'")
    procedures = _get_child_specimens(
        donors, get_specimen_links(exports, "procedure"), strip("parent_id")
    )
    samples = _get_child_specimens(
        procedures, get_specimen_links(exports, "sample"), F.col("parent_id")
    )
    owners = union_by_name(
        [patients.filter("source_project IN ('core', 'rms')"), samples]
    )

    owner_key = F.when(F.col("source_name") == "pdx", F.col("owner_id")).otherwise(
        strip("owner_id")
    )
    slides = exports.read("path_images").filter(F.isnotnull("source_filename"))
    slides = slides.withColumns(
        {"source_project": F.col("source_name"), "key": owner_key}
    )
    return (
        inner_join(slides, owners, ["source_project", "key"], match_nulls=False)
        .groupBy("source_project", PATIENT_ID_COLUMN, "source_filename")
        .agg(F.min("scanned_at").alias("first_scanned"))
    )


def cohort_image_list(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    conditions: str = IMAGED_CHILDREN_WITH_METASTASIS,
) -> DataFrame:
    """Write the registry rows matching a SQL predicate along with their slide file list, and return the list."""
    exports = Exports(spark, input_folder)
    cohort = (
        load_or_build_registry(exports)
        .filter(conditions)
        .filter(F.isnotnull(PATIENT_ID_COLUMN))
    )
    with VersionedOutput.under(spark, output_folder, "extract").new_version(
        conditions=conditions
    ) as extract:
        return extract.write(
            "files", get_slide_files(extract.write("records", cohort), exports)
        )


def audit_sample(
    spark: SparkSession,
    input_folder: InputFolders,
    size: int = 20,
    draw: str = "audit-1",
) -> DataFrame:
    """Sample up to ``size`` patients per source and diagnosis group, with weights that sum to the stratum size.

    Patients are ranked by the SHA-256 digest of ``<draw>:<ID>``, so an auditor can reproduce the sample with
    any tool. Spark's window group limit keeps only each task's smallest hashes before the shuffle; if ``size``
    exceeds the threshold for that optimization, each stratum's row numbering is distributed across tasks.
    """
    stratum_columns = ["source_project", "dx_group"]
    members = checkpoint(
        get_records_with_patient_id(Exports(spark, input_folder))
        .select(*stratum_columns, PATIENT_ID_COLUMN)
        .distinct()
    )
    sample_hash = F.sha2(F.concat(F.lit(f"{draw}:"), PATIENT_ID_COLUMN), 256)
    if size <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        ranked = members.withColumn(
            "draw_no",
            F.row_number().over(
                Window.partitionBy(*stratum_columns).orderBy(sample_hash)
            ),
        )
    else:
        numbered = number_rows(
            members.withColumn("lot", sample_hash), "draw_no", ["lot"], stratum_columns
        )
        ranked = numbered.select(*members.columns, F.col("draw_no").cast("int"))
    stratum_sizes = members.groupBy(*stratum_columns).agg(
        F.count("*").alias("n_members")
    )
    sampled = inner_join(
        ranked.filter(F.col("draw_no") <= size), stratum_sizes, stratum_columns
    )
    return sampled.withColumn(
        "weight", F.col("n_members") / F.least("n_members", F.lit(size))
    )
