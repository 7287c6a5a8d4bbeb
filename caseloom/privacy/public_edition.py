"""De-identify the registry for publication using pseudonymization and k-anonymity."""

import secrets
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.checks import undisputed, nullify_invalid_codes
from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import inner_join, left_join
from caseloom.plans.registry import materialize_registry
from caseloom.plans.stage import RECORDS_TABLE, Release
from caseloom.settings import MAX_PLAUSIBLE_AGE, RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint, checkpoint_to_parquet

QUASI_IDENTIFIERS = ("sex", "race", "ethnicity", "dx_group", "age_band")
OUTCOMES = ("metastasis_diagnosis", "first_event_type", "last_vital_status")
AGE_BAND_YEARS = 5

# Quasi-identifiers are suppressed in this order while a profile is below the minimum group size.
SUPPRESSION_ORDER = ("ethnicity", "race", "age_band", "sex")

_PATIENT_ID_COLUMN = "system_patient_id"


class DisclosureError(RuntimeError):
    """Raised when the public edition contains a profile below the minimum group size."""


def _build_patient_profiles(records: DataFrame) -> DataFrame:
    """Aggregate each patient's ``exact`` quasi-identifier profile and distinct ``outcomes`` in a single shuffle."""
    min_age = F.min(
        F.when(
            F.col("age_diagnosis").between(0, MAX_PLAUSIBLE_AGE), F.col("age_diagnosis")
        )
    )
    age_band = (
        (F.floor(min_age / AGE_BAND_YEARS) * AGE_BAND_YEARS)
        .cast("int")
        .alias("age_band")
    )
    exact_profile = F.struct(*map(undisputed, QUASI_IDENTIFIERS[:-1]), age_band).alias(
        "exact"
    )
    return records.groupBy(_PATIENT_ID_COLUMN).agg(
        exact_profile, F.collect_set(F.struct(*OUTCOMES)).alias("outcomes")
    )


def _generalize_profiles(profiles: DataFrame, min_group_size: int) -> DataFrame:
    """Return the generalized columns, suppression ``level`` and ``group_size`` of each publishable ``exact`` profile.

    Each level processes only distinct profiles and their counts, not patient rows.
    """
    remaining_df = (
        profiles.groupBy("exact").agg(F.count("*").alias("n")).select("*", "exact.*")
    )
    publishable_dfs = []
    for level in range(len(SUPPRESSION_ORDER) + 1):
        remaining_df = remaining_df.withColumns(
            {
                name: F.when(F.lit(False), F.col(name))
                for name in SUPPRESSION_ORDER[:level]
            }
        )
        profiles_with_sizes = checkpoint(
            inner_join(
                remaining_df,
                remaining_df.groupBy(*QUASI_IDENTIFIERS).agg(
                    F.sum("n").alias("group_size")
                ),
                QUASI_IDENTIFIERS,
            )
        )
        meets_min_size = F.col("group_size") >= min_group_size
        publishable_dfs.append(
            profiles_with_sizes.filter(meets_min_size).select(
                "exact", *QUASI_IDENTIFIERS, F.lit(level).alias("level"), "group_size"
            )
        )
        remaining_df = profiles_with_sizes.filter(~meets_min_size).drop("group_size")
    return union_by_name(publishable_dfs)


def _public_id(secret: str) -> Column:
    """Return the pseudonym: the first 128 bits of the SHA-256 hash of ``secret|patient_id|secret``."""
    return F.substring(
        F.sha2(F.concat_ws("|", F.lit(secret), _PATIENT_ID_COLUMN, F.lit(secret)), 256),
        1,
        32,
    )


def deidentify_registry(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    run_date: date = RUN_DATE,
    min_group_size: int = 11,
    secret: str | None = None,
) -> DataFrame:
    """Write the public edition and return each patient's pseudonym and published profile.

    The ``public`` output contains generalized profiles and valid outcome codes. ``public_crosswalk`` maps pseudonyms
    back to registry IDs and must stay private. Pseudonyms are reproducible only with the same secret; if none is
    provided, a random one is used.
    """
    exports = Exports(spark, input_folder)
    release = Release(spark, output_folder, run_date)
    records = nullify_invalid_codes(
        materialize_registry(exports, release).dropna(subset=_PATIENT_ID_COLUMN),
        exports.rules.codebook,
    )
    profiles = checkpoint_to_parquet(_build_patient_profiles(records))
    public_id = F.when(
        F.isnotnull("level"), _public_id(secret or secrets.token_hex())
    ).alias("public_id")
    # Checkpoint so that Spark knows the distinct profiles are small enough to join without shuffling the patients.
    generalized_df = checkpoint_to_parquet(
        left_join(
            profiles,
            checkpoint_to_parquet(_generalize_profiles(profiles, min_group_size)),
            "exact",
        ).drop("exact")
    )
    patients = generalized_df.select(
        _PATIENT_ID_COLUMN,
        public_id,
        *QUASI_IDENTIFIERS,
        "level",
        "group_size",
        "outcomes",
    )
    publishable_df = patients.dropna(subset="level")

    with release.output("public").new_version(min_group_size=min_group_size) as version:
        # Repartition by pseudonym so that file and row order reveal nothing about the registry IDs.
        repartitioned_df = publishable_df.select(
            "public_id", *QUASI_IDENTIFIERS, F.inline("outcomes")
        ).repartition("public_id")
        public_df = version.write(
            RECORDS_TABLE, repartitioned_df.sortWithinPartitions("public_id")
        )
        group_sizes = public_df.groupBy(*QUASI_IDENTIFIERS).agg(
            F.count_distinct("public_id").alias("n")
        )
        if not group_sizes.filter(F.col("n") < min_group_size).isEmpty():
            raise DisclosureError(
                f"{version.path} holds a profile of fewer than {min_group_size} patients"
            )
        release.output("public_crosswalk").store(
            "ids",
            publishable_df.select("public_id", _PATIENT_ID_COLUMN),
            edition=version.number,
        )
    return patients.drop("outcomes")
