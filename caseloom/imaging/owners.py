"""Resolve slides to the records and patients they belong to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.coding import concat_matching_names
from caseloom.functions.text import strip
from caseloom.operators.columns import union_by_name, with_constants
from caseloom.operators.joins import (
    salted_left_join,
    left_join,
    semi_join_any,
    count_unmatched_keys,
)
from caseloom.plans.pdx import get_specimen_links
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint


def _get_owner_keys_by_source(exports: Exports) -> dict[str, DataFrame]:
    """Return the valid ``owner_id`` values for each image source."""
    return {
        "core": exports.read("core_patients").select("record_id"),
        "rms": exports.read("rms_clinical").select("patient_usi"),
        "pdx": exports.read("specimens", kind="sample").select("item_id"),
    }


def image_owners_not_enrolled(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """List slide owner IDs with no match in their source, flagging those that match after stripping whitespace."""
    exports = Exports(spark, input_folder)
    keys_by_source = _get_owner_keys_by_source(exports)
    known_owners = union_by_name(
        with_constants(keys.toDF("owner_id"), source_name=source)
        for source, keys in keys_by_source.items()
    )
    known_owners = known_owners.select("source_name", "owner_id").distinct()
    images = exports.read("path_images").filter(
        F.col("source_name").isin(*keys_by_source)
    )
    unmatched_owners = count_unmatched_keys(
        images, known_owners, ["source_name", "owner_id"], "n_images"
    )
    with_stripped_match = left_join(
        unmatched_owners.withColumn("stripped", strip("owner_id")),
        with_constants(known_owners, found=True),
        {"source_name": "source_name", "stripped": "owner_id"},
        match_nulls=False,
    )
    return with_stripped_match.select(
        "source_name",
        "owner_id",
        "n_images",
        F.isnotnull("found").alias("known_if_stripped"),
    )


def records_with_material(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Return the in-house records that have a biospecimen or a slide."""
    exports = Exports(spark, input_folder)
    records = exports.read("core_patients").select(
        "row_no", "record_id", "system_patient_id", "dx_group"
    )
    material_owner_ids = [
        exports.read("specimens", kind="biospecimen").select("parent_id"),
        exports.read("path_images", source_name="core").select("owner_id"),
    ]
    return semi_join_any(records, "record_id", material_owner_ids)


def resolve_image_owners(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Resolve each tissue bank slide to a patient via its sample and procedure, or report the first missing link.

    The lineage is joined from the patient side first, so the slides, by far the largest table, are joined only once.
    """
    exports = Exports(spark, input_folder)
    patients = with_constants(
        exports.read("pdx_patients").select("patient_id").distinct(), status="resolved"
    )
    procedures = get_specimen_links(exports, "procedure").toDF(
        "procedure_id", "patient_id"
    )
    samples = get_specimen_links(exports, "sample").toDF("sample_id", "procedure_id")
    images = exports.read("path_images", source_name="pdx").selectExpr(
        "row_no AS image_row", "owner_id AS sample_id"
    )

    lineage = left_join(procedures, patients, "patient_id", match_nulls=False).fillna(
        {"status": "no_patient"}
    )
    lineage = salted_left_join(samples, [lineage], "procedure_id").fillna(
        {"status": "no_procedure"}
    )
    return salted_left_join(images, [checkpoint(lineage)], "sample_id").fillna(
        {"status": "no_sample"}
    )


def check_image_flags(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Find in-house records whose biospecimen image flags conflict with each other or with the scanned slides.

    The registry does not validate the flag, so these records report slides that do not exist, omit slides
    that do, or appear twice.
    """
    exports = Exports(spark, input_folder)
    record_references = [
        exports.read("core_patients").selectExpr("record_id", "true AS enrolled"),
        exports.read("specimens", kind="biospecimen").selectExpr(
            "parent_id AS record_id", "availability_pathimg"
        ),
        exports.read("path_images", source_name="core").selectExpr(
            "owner_id AS record_id", "true AS slide"
        ),
    ]
    by_record = (
        union_by_name(record_references)
        .filter(F.isnotnull("record_id"))
        .groupBy("record_id")
    )
    counts = by_record.agg(
        F.expr("any(enrolled) AS enrolled"),
        F.expr("count_if(availability_pathimg = 'Yes') AS n_flagged_yes"),
        F.expr("count_if(availability_pathimg = 'No') AS n_flagged_no"),
        F.expr("count(slide) AS n_images"),
    )
    problems = concat_matching_names(
        {
            "conflicting_flags": F.expr("n_flagged_yes > 0 AND n_flagged_no > 0"),
            "missing_slides": F.expr("n_flagged_yes > 0 AND n_images = 0"),
            "hidden_slides": F.expr("n_flagged_yes = 0 AND n_images > 0"),
        }
    )
    return (
        counts.withColumn("problems", problems)
        .filter("enrolled AND problems != ''")
        .drop("enrolled")
    )
