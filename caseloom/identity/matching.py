"""Probabilistic record linkage of patients across sources, without relying on a shared identifier.

Each source's patients are deduplicated into profiles with counts. Profiles that agree on the fields of a blocking
key form a block. When a source has exactly one profile in a block, it is compared with all other sources' profiles
in that block. Many-to-many blocks are never expanded into pairs: unless a more specific key resolves them, their
members are reported as an ambiguous group. Patients sharing a profile are also ambiguous, never linked arbitrarily.

The weights for exact matches, near matches and mismatches are learned without labels. Candidate generation also
runs on decoys: the same patients, with ages shifted by a few months, using a different offset per source.
This breaks every true match but preserves the rate of chance matches, so a comparison pattern indicates a true
match to the extent that its real pairs outnumber its decoys. Record IDs are held out and used for evaluation.
"""

from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.ages import years_to_tenths
from caseloom.operators.checks import undisputed, nullify_invalid_codes
from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import inner_join, left_join
from caseloom.plans.registry import SOURCE_NAMES, load_or_build_registry
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import Codebook
from caseloom.sources.outputs import VersionedOutput
from caseloom.sources.workspace import (
    checkpoint,
    create_literal_df,
    checkpoint_to_parquet,
)

AGE_COLUMNS = ("age_diagnosis", "age_first_event", "age_last_followup")
DEMOGRAPHIC_COLUMNS = ("sex", "race", "ethnicity")
DIAGNOSIS_COLUMNS = ("dx_group", "metastasis_diagnosis")
OUTCOME_COLUMNS = ("first_event_type", "last_vital_status")
CODE_COLUMNS = (*DEMOGRAPHIC_COLUMNS, *DIAGNOSIS_COLUMNS, *OUTCOME_COLUMNS)


class BlockingKey(NamedTuple):
    """Fields on which candidate pairs must agree. If ``tolerant``, ages may differ by a tenth of a year."""

    fields: tuple[str, ...]
    tolerant: bool = False

    def spellings(self) -> list[str]:
        """Return a SQL expression for each variant of this key; each evaluates to null if any field is null.

        A tolerant age is rounded up to both an odd and an even tenth, so adjacent ages share one of the two values.
        """
        field_variants = (
            (
                [f"({name} | 1)", f"(({name} + 1) & -2)"]
                if self.tolerant and name in AGE_COLUMNS
                else [name]
            )
            for name in self.fields
        )
        return [
            " || '|' || ".join(combination) for combination in product(*field_variants)
        ]


# The full key first, then looser keys that tolerate fields that are incorrect or missing from a source.
BLOCKING_KEYS = (
    BlockingKey((*AGE_COLUMNS, *CODE_COLUMNS)),
    BlockingKey((*AGE_COLUMNS, *DEMOGRAPHIC_COLUMNS, "dx_group")),
    BlockingKey((*AGE_COLUMNS, *DIAGNOSIS_COLUMNS, *OUTCOME_COLUMNS)),
    BlockingKey(("age_first_event", "age_last_followup", *CODE_COLUMNS)),
    BlockingKey(("age_diagnosis", "age_first_event", *CODE_COLUMNS)),
    BlockingKey(("age_diagnosis", "age_last_followup", *CODE_COLUMNS), tolerant=True),
    BlockingKey(
        (
            "age_diagnosis",
            "age_last_followup",
            "sex",
            "race",
            "dx_group",
            "last_vital_status",
        )
    ),
    BlockingKey(AGE_COLUMNS),
    BlockingKey(("age_diagnosis", "age_last_followup", "dx_group")),
    BlockingKey(("age_diagnosis", *DEMOGRAPHIC_COLUMNS, *DIAGNOSIS_COLUMNS)),
)

# Age offset per source, in tenths of a year: well above any rounding difference between two sources.
DECOY_SHIFT = 3

# The prior treats a candidate pair as a chance match, and the L2 penalty keeps the weights small.
PRIOR_LOG_ODDS = -3.0
PENALTY = 0.5
MAX_ITERATIONS = 1_000
CONVERGENCE_TOLERANCE = 1e-5

# The weights are fitted on at most this many of the most frequent comparison patterns.
MAX_COMPARISON_PATTERNS = 100_000

_PATIENT_KEY = ["source_project", "system_patient_id"]
_BLOCK_KEY = ["is_decoy", "block"]
_PAIR_KEY = ["is_decoy", "profile_a", "profile_b"]


def _consolidate_patients(registry: DataFrame, codebook: Codebook) -> DataFrame:
    """Aggregate to one row per patient, treating invalid or conflicting codes and implausible ages as null."""

    def aggregate_age(name: str) -> Column:
        tenths = F.when(
            F.col(name).between(0, MAX_PLAUSIBLE_AGE), years_to_tenths(F.col(name))
        )
        return (F.max if name == "age_last_followup" else F.min)(tenths).alias(name)

    cleaned = nullify_invalid_codes(registry, codebook)
    profile_hash = F.unhex(
        F.md5(F.to_json(F.struct("source_project", *AGE_COLUMNS, *CODE_COLUMNS)))
    )
    return (
        cleaned.groupBy(*_PATIENT_KEY)
        .agg(*map(aggregate_age, AGE_COLUMNS), *map(undisputed, CODE_COLUMNS))
        .withColumn("profile", profile_hash)
    )


def _build_profiles(patients: DataFrame) -> DataFrame:
    """Return distinct profiles and their decoys, with ``n_patients`` and ``n_alike`` (profiles with the same codes)."""
    by_profile = patients.groupBy(
        "profile", "source_project", *AGE_COLUMNS, *CODE_COLUMNS
    )
    profiles = checkpoint_to_parquet(by_profile.agg(F.count("*").alias("n_patients")))
    # Materialize the code combination counts so Spark sees how small they are and avoids shuffling the profiles.
    with_counts = inner_join(
        profiles,
        checkpoint_to_parquet(
            profiles.groupBy(*CODE_COLUMNS).agg(F.count("*").alias("n_alike"))
        ),
        CODE_COLUMNS,
    )
    age_offset = (
        F.array_position(F.lit(SOURCE_NAMES), F.col("source_project")) * DECOY_SHIFT
    )
    with_decoys = with_counts.withColumn("is_decoy", F.explode(F.lit([False, True])))
    return with_decoys.withColumns(
        {
            name: F.col(name) + F.when(F.col("is_decoy"), age_offset).otherwise(0)
            for name in AGE_COLUMNS
        }
    )


def _build_block_matches(profiles: DataFrame) -> DataFrame:
    """Return one row per profile, block and ``other_source`` in that block.

    ``sole`` is the other source's only profile in the block, or null if it has several. Block members are shuffled
    once. A block contains only distinct profiles that agree on an age and other fields, so identical patients and
    duplicate rows do not increase its size.
    """
    key_exprs = [
        f"'{key_index:02d}|' || {key_expr}"
        for key_index, key in enumerate(BLOCKING_KEYS)
        for key_expr in key.spellings()
    ]
    block_expr = f"stack({len(key_exprs)}, {', '.join(key_exprs)}) AS block"
    members = profiles.selectExpr(
        "is_decoy", "source_project", "profile", "n_patients", block_expr
    ).dropna()
    source_window = Window.partitionBy(*_BLOCK_KEY, "source_project").orderBy("profile")
    cumulative_window = source_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    source_summary = F.struct(
        F.col("source_project").alias("other_source"),
        F.when(F.row_number().over(source_window) == 1, F.col("profile")).alias("sole"),
        F.sum("n_patients").over(cumulative_window).alias("n_candidates"),
    )
    is_last = F.lead("profile").over(source_window).isNull()
    summarized = members.repartition(*_BLOCK_KEY).withColumn(
        "side", F.when(is_last, source_summary)
    )
    with_all_summaries = summarized.withColumn(
        "sides", F.collect_list("side").over(Window.partitionBy(*_BLOCK_KEY))
    )
    block_matches = with_all_summaries.select(
        *members.columns, F.inline("sides")
    ).filter("source_project != other_source")
    # Decoys are only used as candidate pairs; their ambiguous groups are never reported.
    return block_matches.filter("sole IS NOT NULL OR NOT is_decoy")


def _build_pair_columns() -> list[Column]:
    is_first = F.col("source_project") < F.col("other_source")
    profile_columns = (
        F.when(condition, F.col("profile")).otherwise(F.col("sole"))
        for condition in (is_first, ~is_first)
    )
    return [column.alias(name) for column, name in zip(profile_columns, _PAIR_KEY[1:])]


def _candidates(block_matches: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return candidate pairs with their most specific ``block`` and their comparison vector, ``clues``.

    ``crowd`` is the base-2 logarithm of the pair's larger ``n_alike``, rounded down.
    """
    pairs = (
        block_matches.dropna(subset="sole")
        .groupBy("is_decoy", *_build_pair_columns())
        .agg(F.min("block").alias("block"))
    )
    attributes = F.struct(
        "source_project", *AGE_COLUMNS, *CODE_COLUMNS, "n_alike", "n_patients"
    )
    for side in "ab":
        join_keys = ["is_decoy", f"profile_{side}"]
        pairs = inner_join(
            pairs,
            profiles.select("is_decoy", "profile", attributes).toDF(*join_keys, side),
            join_keys,
        )

    def build_comparison_expr(name: str) -> str:
        near_match_clause = f"WHEN abs(b.{name} - a.{name}) = 1 THEN format_string('%+d', b.{name} - a.{name})"
        return f"""'{name} ' || CASE WHEN a.{name} = b.{name} THEN 'equal' {near_match_clause if name in AGE_COLUMNS else ""}
            WHEN a.{name} != b.{name} THEN 'differs' ELSE 'unknown' END"""

    comparisons = ", ".join(
        [
            "a.source_project || ' with ' || b.source_project",
            *map(build_comparison_expr, (*AGE_COLUMNS, *CODE_COLUMNS)),
        ]
    )
    side_exprs = (
        f"struct(profile_{side} AS profile, {side}.source_project, {side}.n_patients) AS {side}"
        for side in "ab"
    )
    log_frequency = "floor(log2(greatest(a.n_alike, b.n_alike)))"
    return pairs.selectExpr(
        "is_decoy",
        "block",
        *side_exprs,
        f"array({comparisons}) AS clues",
        f"{log_frequency} AS crowd",
    )


def _fit_match_weights(patterns: list[Row]) -> dict[str, float]:
    """Fit additive log-odds match weights by Fisher scoring on the counts per comparison pattern.

    A pattern with match odds ``x`` is expected to have ``1 + x`` real candidate pairs per decoy pair.
    """
    feature_names = sorted(
        {comparison for pattern in patterns for comparison in pattern.clues}
    )
    features = np.array(
        [
            [*(name in pattern.clues for name in feature_names), pattern.crowd]
            for pattern in patterns
        ],
        dtype=float,
    )
    features = features.reshape(len(patterns), len(feature_names) + 1)
    n_real, n_all = (
        np.array([pattern[count_column] for pattern in patterns])
        for count_column in ("n_real", "n_all")
    )
    weights = np.zeros(len(feature_names) + 1)
    for _ in range(MAX_ITERATIONS):
        p_match = (1 + np.tanh((PRIOR_LOG_ODDS + features @ weights) / 2)) / 2
        p_real = 1 / (2 - p_match)
        gradient = (
            features.T @ ((n_real - n_all * p_real) * p_match) - PENALTY * weights
        )
        fisher_information = (
            features.T * (n_all * p_real * (1 - p_real) * p_match**2)
        ) @ features
        step = np.linalg.solve(
            fisher_information + PENALTY * np.eye(len(weights)), gradient
        )
        max_change = np.abs(features @ step).max(initial=0)
        weights += step / max(2, max_change)
        if max_change < CONVERGENCE_TOLERANCE:
            return dict(zip([*feature_names, "crowd"], weights.tolist()))
    raise ArithmeticError(
        f"The linkage weights did not settle within {MAX_ITERATIONS} steps"
    )


def _classify_matches(
    candidates: DataFrame,
    block_matches: DataFrame,
    weights: dict[str, float],
    threshold: float,
) -> DataFrame:
    """Assign each profile a match status for every other source in which it has a candidate.

    A pair is a likely match if its odds, multiplied by the larger of its profiles' patient counts, give a probability
    above the threshold. It is linked if both profiles have a single patient and each is the other's unique best match.
    """
    weight_map = F.map_from_arrays(F.lit(list(weights)), F.lit(list(weights.values())))
    base_log_odds = PRIOR_LOG_ODDS + weights["crowd"] * F.col("crowd")
    odds = F.exp(
        F.round(
            F.aggregate(
                "clues",
                base_log_odds,
                lambda acc, comparison: acc + weight_map[comparison],
            ),
            6,
        )
    )
    discrepancies = F.array_join(
        F.filter(
            F.slice("clues", 2, len(AGE_COLUMNS + CODE_COLUMNS)),
            lambda comparison: ~comparison.endswith("equal"),
        ),
        ",",
    )
    scored = candidates.filter("NOT is_decoy").select(
        "block", "a", "b", odds.alias("odds"), discrepancies.alias("doubts")
    )
    directed_pairs = scored.selectExpr("*", "stack(2, a, b, b, a) AS (own, other)")
    is_likely = (
        F.expr("odds * greatest(own.n_patients, other.n_patients)") * (1 - threshold)
        > threshold
    )

    group_keys = ["profile", "source_project", "n_patients", "other_source"]
    score_groups = directed_pairs.selectExpr(
        "*", "own.*", "other.source_project AS other_source"
    ).groupBy(*group_keys, "odds")
    score_groups = score_groups.agg(
        F.max(is_likely).alias("is_likely"),
        F.sum("other.n_patients").alias("n_candidates"),
        F.min(
            F.struct("block", F.col("other.profile").alias("partner"), "doubts")
        ).alias("first"),
    )
    best_match_expr = F.max(
        F.struct("is_likely", "odds", "n_candidates", "first.*")
    ).alias("best")
    best_matches = checkpoint(
        score_groups.groupBy(*group_keys)
        .agg(best_match_expr)
        .select(*group_keys, "best.*")
    )

    is_unique_match = F.expr("is_likely AND n_patients = 1 AND n_candidates = 1")
    reverse_matches = best_matches.filter(is_unique_match).selectExpr(
        "partner AS profile", "profile AS partner", "true AS is_mutual"
    )
    status = (
        F.when(is_unique_match & F.col("is_mutual"), "linked")
        .when(F.col("is_likely"), "ambiguous")
        .otherwise("rejected")
    )
    classified = left_join(
        best_matches, reverse_matches, ["profile", "partner"]
    ).withColumn("status", status)
    ambiguous_blocks = block_matches.filter("sole IS NULL AND NOT is_decoy").selectExpr(
        *group_keys, "block", "n_candidates"
    )

    priority = F.expr(
        "CASE WHEN is_likely THEN 0 WHEN is_likely IS NULL THEN 1 ELSE 2 END"
    )
    top_result = F.min(
        F.struct(
            priority, "block", "status", "n_candidates", "partner", "odds", "doubts"
        )
    ).alias("verdict")
    all_results = union_by_name(
        [classified, ambiguous_blocks.withColumn("status", F.lit("ambiguous"))]
    )
    return (
        all_results.groupBy("profile", "other_source")
        .agg(top_result)
        .select("profile", "other_source", "verdict.*")
    )


def _join_matches_to_patients(
    profile_matches: DataFrame, patients: DataFrame
) -> DataFrame:
    partner_ids = patients.groupBy(F.col("profile").alias("partner")).agg(
        F.min("system_patient_id").alias("partner_id")
    )
    is_linked = F.col("status") == "linked"
    with_partner_ids = union_by_name(
        [
            inner_join(profile_matches.filter(is_linked), partner_ids, "partner"),
            profile_matches.filter(~is_linked),
        ]
    )
    return inner_join(
        patients.select(*_PATIENT_KEY, "profile"), with_partner_ids, "profile"
    ).selectExpr(
        *(
            *_PATIENT_KEY,
            "other_source",
            "status",
            "partner_id",
            "block AS group_id",
            "n_candidates",
        ),
        *("round(odds / (1 + odds), 6) AS probability", "doubts"),
    )


def _find_shared_record_ids(registry: DataFrame) -> DataFrame:
    """Return the record IDs that each patient shares with each other source.

    ``holder`` is the other source's patient with that record ID, or null if there are several.
    """
    patient_records = checkpoint(
        registry.select(*_PATIENT_KEY, "record_id").filter("record_id != ''").distinct()
    )
    record_owners = patient_records.groupBy(
        "record_id", F.col("source_project").alias("other_source")
    ).agg(F.expr("IF(count(*) = 1, max(system_patient_id), NULL) AS holder"))
    return inner_join(patient_records, record_owners, "record_id").filter(
        "source_project != other_source"
    )


def _with_known_links(patient_matches: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Set the status to 'known' for linked patients that also share a record ID."""
    link_key = [*_PATIENT_KEY, "other_source"]
    linked_records = inner_join(
        shared_ids,
        patient_matches.dropna(subset="partner_id").select(*link_key, "partner_id"),
        link_key,
    )
    partner_records = shared_ids.selectExpr(
        "source_project AS other_source", "system_patient_id AS partner_id", "record_id"
    )
    known_links = (
        linked_records.join(partner_records, partner_records.columns, "left_semi")
        .select(*link_key, F.lit("known").alias("known"))
        .distinct()
    )
    return (
        left_join(patient_matches, known_links, link_key)
        .withColumn("status", F.coalesce("known", "status"))
        .drop("known")
    )


def _evaluate_recall(patient_matches: DataFrame, shared_ids: DataFrame) -> DataFrame:
    """Count the ground-truth matches given by shared record IDs, in total and by linkage outcome."""
    labeled_matches = left_join(
        shared_ids.drop("record_id").dropna().distinct(),
        patient_matches,
        [*_PATIENT_KEY, "other_source"],
    )
    return labeled_matches.selectExpr(
        "count(*) AS n_proven",
        "count_if(partner_id = holder) AS n_found",
        "count_if(partner_id != holder) AS n_mistaken",
        "count_if(status = 'ambiguous') AS n_ambiguous",
        "count_if(status = 'rejected') AS n_rejected",
    )


def probabilistic_patient_linkage(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Link patients across sources, returning one result per patient and other source with a candidate match.

    ``status`` is 'linked' (to ``partner_id``), 'known' (linked and sharing a record ID), 'ambiguous' (among the
    ``n_candidates`` in group ``group_id``) or 'rejected'. ``doubts`` lists the fields on which the best candidate
    is not an exact match. The learned weights and the recall against matches confirmed by a shared record ID
    are written alongside the results.
    """
    exports = Exports(spark, input_folder)
    registry = checkpoint_to_parquet(
        load_or_build_registry(exports)
        .dropna(subset=_PATIENT_KEY)
        .select(*_PATIENT_KEY, "record_id", *AGE_COLUMNS, *CODE_COLUMNS)
    )
    patients = checkpoint_to_parquet(
        _consolidate_patients(registry, exports.rules.codebook)
    )
    profiles = checkpoint_to_parquet(_build_profiles(patients))
    block_matches = checkpoint_to_parquet(_build_block_matches(profiles))
    candidates = checkpoint_to_parquet(_candidates(block_matches, profiles))

    patterns = candidates.groupBy("clues", "crowd").agg(
        F.count_if(~F.col("is_decoy")).alias("n_real"), F.count("*").alias("n_all")
    )
    weights = _fit_match_weights(
        patterns.orderBy(F.desc("n_all"), "clues", "crowd").take(
            MAX_COMPARISON_PATTERNS
        )
    )
    patient_matches = checkpoint_to_parquet(
        _join_matches_to_patients(
            checkpoint(
                _classify_matches(candidates, block_matches, weights, threshold)
            ),
            patients,
        )
    )
    shared_ids = checkpoint_to_parquet(_find_shared_record_ids(registry))
    with VersionedOutput.under(spark, output_folder, "probable_links").new_version(
        threshold=threshold
    ) as version:
        version.write(
            "weights",
            create_literal_df(spark, weights.items(), "clue string, log_odds double"),
        )
        version.write("recall", _evaluate_recall(patient_matches, shared_ids))
        return version.write("verdicts", _with_known_links(patient_matches, shared_ids))
