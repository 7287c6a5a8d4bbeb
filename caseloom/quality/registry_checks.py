"""Detailed registry data quality checks that identify the offending source, patient or value."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.coding import concat_matching_names
from caseloom.operators.checks import (
    codebook_checks,
    get_check_failures,
    undisputed,
    has_multiple_values,
    normalize_code_spellings,
    nullify_invalid_codes,
)
from caseloom.operators.summaries import summarize_columns
from caseloom.plans.registry import SOURCE_NAMES, load_or_build_registry
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders

PRIMARY_KEY = ("system_patient_id", "record_id", "age_last_followup")

# Round ages in the primary key to this many decimals to ignore floating-point error.
KEY_DECIMALS = 6

# Demographic columns, which describe the patient rather than the disease.
TIME_INVARIANT_COLUMNS = ("sex", "race", "ethnicity")


def check_codebook_values(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """List every value that the codebook does not allow, with row and patient counts per source."""
    exports = Exports(spark, input_folder)
    registry = load_or_build_registry(exports)
    checks = codebook_checks(registry, exports.rules.codebook)
    return (
        get_check_failures(
            registry, checks, keep=["source_project", "system_patient_id"]
        )
        .groupBy("source_project", "column_name", "bad_value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("system_patient_id").alias("n_patients"),
        )
    )


def check_required_values(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Count nulls per source in the columns that the data dictionary requires. No column is exempt."""
    exports = Exports(spark, input_folder)
    registry = load_or_build_registry(exports)
    required_columns = [
        name for name in exports.dictionary.required if name in registry.columns
    ]
    null_counts = summarize_columns(
        registry,
        required_columns,
        lambda name: {"n_null": F.count_if(F.isnull(name)), "n_rows": F.count("*")},
        by=["source_project"],
    )
    return null_counts.filter("n_null > 0")


def check_one_to_many_ids(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Find record IDs and source keys that map to multiple patient IDs, counting null as a distinct ID.

    Source keys are checked twice: across all sources, where keys may collide by chance, and within
    each source, where a collision is always an error.
    """
    keys = load_or_build_registry(Exports(spark, input_folder)).selectExpr(
        f"shiftleft(1L, int(array_position(array{tuple(SOURCE_NAMES)}, source_project))) AS source_bit",
        "system_patient_id",
        """stack(3,
            'record', NULL, record_id,
            'source_key', NULL, source_project_patient_id,
            'source_key_in_project', source_project, source_project_patient_id
        ) AS (check_name, source_project, key_value)""",
    )
    key_counts = keys.groupBy("check_name", "source_project", "key_value").agg(
        F.count_distinct(F.struct("system_patient_id")).alias("n_ids"),
        F.bit_count(F.bit_or("source_bit")).cast("long").alias("n_sources"),
        F.count("*").alias("n_rows"),
    )
    return key_counts.filter("n_ids > 1")


def check_primary_key(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Find duplicate primary keys and list the columns in which their rows differ."""
    registry = load_or_build_registry(Exports(spark, input_folder))
    differing_columns = concat_matching_names(
        {
            name: has_multiple_values(name)
            for name in sorted(registry.columns)
            if name not in PRIMARY_KEY
        }
    )
    return (
        registry.withColumn(
            "age_last_followup", F.round("age_last_followup", KEY_DECIMALS)
        )
        .groupBy(*PRIMARY_KEY)
        .agg(F.count("*").alias("n_rows"), differing_columns.alias("differing_columns"))
        .filter("n_rows > 1")
    )


def _plausible_age() -> Column:
    return F.when(
        F.col("age_diagnosis").between(0, MAX_PLAUSIBLE_AGE), F.col("age_diagnosis")
    )


def check_shared_records(
    spark: SparkSession, input_folder: InputFolders, max_years: float = 1.0
) -> DataFrame:
    """Find record IDs whose demographics conflict across sources, which suggests a miscopied ID.

    Sources conflict on a column if each has exactly one valid, known value and those values differ, or if
    their minimum plausible ages at diagnosis are more than ``max_years`` apart.
    """
    exports = Exports(spark, input_folder)
    registry = load_or_build_registry(exports).filter("record_id != ''")
    cleaned = nullify_invalid_codes(registry, exports.rules.codebook).replace(
        "Unknown", None, list(TIME_INVARIANT_COLUMNS)
    )
    source_profiles = cleaned.groupBy("record_id", "source_project").agg(
        *map(undisputed, TIME_INVARIANT_COLUMNS), F.min(_plausible_age()).alias("age")
    )
    conflicts = {name: F.min(name) < F.max(name) for name in TIME_INVARIANT_COLUMNS}
    conflicts["age_diagnosis"] = F.max("age") - F.min("age") > max_years
    sources = F.array_join(F.sort_array(F.collect_list("source_project")), ",")
    records = source_profiles.groupBy("record_id").agg(
        sources.alias("sources"), concat_matching_names(conflicts).alias("conflicts")
    )
    return records.filter("conflicts != ''")


def check_small_cells(
    spark: SparkSession, input_folder: InputFolders, min_patients: int = 5
) -> DataFrame:
    """List profiles shared by fewer than ``min_patients`` patients, which risk re-identification if published.

    A profile is a combination of quasi-identifiers: sex, race, ethnicity, diagnosis group and age in years.
    Codes that differ from a valid code only in case or padding are normalized to it. Columns with any other
    invalid code are listed in ``miscoded``: such profiles may be rare only due to spelling, and need curation first.
    """
    exports = Exports(spark, input_folder)
    patients = load_or_build_registry(exports).filter(F.isnotnull("system_patient_id"))
    profile_columns = (*TIME_INVARIANT_COLUMNS, "dx_group")
    codebook = {
        name: codes
        for name, codes in exports.rules.codebook.items()
        if name in profile_columns
    }
    patients = normalize_code_spellings(patients, codebook)
    miscoded = concat_matching_names(
        {
            check.column_name: check.fails
            for check in codebook_checks(patients, codebook)
        }
    )
    profiles = patients.groupBy(
        *profile_columns,
        F.floor(_plausible_age()).alias("age_year"),
        miscoded.alias("miscoded"),
    )
    patient_counts = profiles.agg(
        F.count_distinct("system_patient_id").alias("n_patients")
    )
    return patient_counts.filter(F.col("n_patients") < min_patients)
