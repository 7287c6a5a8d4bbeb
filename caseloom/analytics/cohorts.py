"""Patient counts and descriptive statistics for the registry.

Every job first aggregates to one row per group and patient to mitigate skew: a source or diagnosis that
dominates the registry is still distributed across the cluster by patient.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.operators.columns import get_string_columns
from caseloom.operators.duplicates import with_key_count
from caseloom.operators.summaries import unpivot_columns, summarize_columns
from caseloom.plans.registry import load_or_build_registry
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.schemas import AGE_COLUMNS, REGISTRY_TABLE
from caseloom.sources.workspace import checkpoint

PATIENT_ID_COLUMN = "system_patient_id"
CUBE_DIMENSIONS = ("source_project", "dx_group", "sex", "last_vital_status")

# The relative rank error of an approximate percentile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

_PATIENT_COUNT_COLUMNS = ("n_patients", "n_imaged_patients")


def get_records_with_patient_id(exports: Exports) -> DataFrame:
    """Return the registry rows with a non-null patient ID."""
    return load_or_build_registry(exports).filter(F.isnotnull(PATIENT_ID_COLUMN))


def _pre_aggregate_counts(registry: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count rows, patients and imaged patients by all dimensions, for later roll-up to any subset of them.

    Most patients have a single combination of dimension values, so they cannot be double-counted and are
    aggregated here. The few with several combinations keep separate rows, with their ID in ``ambiguous``.
    """
    imaged = F.expr("any(pathimg = 'Yes') AS imaged")
    combinations = checkpoint(
        registry.groupBy(*dimensions, PATIENT_ID_COLUMN).agg(
            F.count("*").alias("n_rows"), imaged
        )
    )
    ambiguous_id = F.when(F.col("n_held") > 1, F.col(PATIENT_ID_COLUMN)).alias(
        "ambiguous"
    )
    return (
        with_key_count(combinations, [PATIENT_ID_COLUMN], "n_held")
        .groupBy(*dimensions, ambiguous_id)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count(PATIENT_ID_COLUMN).alias("n_patients"),
            F.count(F.when(F.col("imaged"), F.col(PATIENT_ID_COLUMN))).alias(
                "n_imaged_patients"
            ),
        )
    )


def _sum_counts_by_group(
    partial_counts: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Sum pre-aggregated counts by group, counting each ``ambiguous`` patient once per group."""
    sums = [F.sum(name).alias(name) for name in ("n_rows", *_PATIENT_COUNT_COLUMNS)]
    capped_counts = {
        name: F.expr(f"IF(ambiguous IS NULL, {name}, least({name}, 1))")
        for name in _PATIENT_COUNT_COLUMNS
    }
    return (
        partial_counts.groupBy(*group_columns, "ambiguous")
        .agg(*sums)
        .withColumns(capped_counts)
        .groupBy(*group_columns)
        .agg(*sums)
    )


def registry_facet_counts(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Count rows and patients for each value, including null, of the filterable columns."""
    exports = Exports(spark, input_folder)
    registry = load_or_build_registry(exports)
    filter_columns = exports.dictionary.names(
        target_table=REGISTRY_TABLE, display_filter="Yes"
    )
    facets = [name for name in get_string_columns(registry) if name in filter_columns]
    by_facet = unpivot_columns(
        _pre_aggregate_counts(registry, facets),
        facets,
        keep=["ambiguous", "n_rows", *_PATIENT_COUNT_COLUMNS],
    )
    totals = _sum_counts_by_group(by_facet, ["column_name", "value"])
    return totals.selectExpr(
        "column_name", "value AS facet_value", "n_rows", "n_patients"
    )


def cohort_cube(
    spark: SparkSession,
    input_folder: InputFolders,
    dimensions: Sequence[str] = CUBE_DIMENSIONS,
) -> DataFrame:
    """Count rows, patients and imaged patients for every subset of the dimensions.

    ``grouped_by`` has a '1' for each dimension in the grouping set, which distinguishes null values from subtotals.
    """
    grouping_masks = ["".join(flags) for flags in product("01", repeat=len(dimensions))]
    masked_dimensions = {
        name: F.when(F.substring("grouped_by", position, 1) == "1", F.col(name))
        for position, name in enumerate(dimensions, start=1)
    }
    partial_counts = _pre_aggregate_counts(
        load_or_build_registry(Exports(spark, input_folder)), dimensions
    )
    by_grouping_set = partial_counts.withColumn(
        "grouped_by", F.explode(F.lit(grouping_masks))
    ).withColumns(masked_dimensions)
    return _sum_counts_by_group(by_grouping_set, ["grouped_by", *dimensions])


def diagnosis_age_histogram(
    spark: SparkSession, input_folder: InputFolders, last_year: int = 25
) -> DataFrame:
    """Count patients by diagnosis group and age at first diagnosis; the ``last_year`` bin includes all older ages."""
    age_bin = F.least(F.floor(F.min("age_diagnosis")), F.lit(last_year))
    patients = (
        get_records_with_patient_id(Exports(spark, input_folder))
        .filter(F.col("age_diagnosis").between(0, MAX_PLAUSIBLE_AGE))
        .groupBy("dx_group", PATIENT_ID_COLUMN)
        .agg(age_bin.alias("year"))
    )
    bins = F.array(
        *(F.expr(f"count_if(year = {year})") for year in range(last_year + 1))
    )
    histograms = patients.groupBy("dx_group").agg(
        bins.alias("bins"), F.count("*").alias("n_group")
    )
    age_counts = histograms.select(
        "dx_group", "n_group", F.posexplode("bins").alias("age_year", "n_patients")
    )
    cumulative_count = F.sum("n_patients").over(
        Window.partitionBy("dx_group").orderBy("age_year")
    )
    return age_counts.withColumn(
        "cumulative_share", cumulative_count / F.col("n_group")
    ).drop("n_group")


def image_coverage_by_diagnosis(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Summarize slide coverage and slides per patient by source and diagnosis group.

    The exact median is computed from a histogram of slide counts, which stays small regardless of the
    number of patients.
    """
    group_columns = ["source_project", "dx_group"]
    histogram = (
        get_records_with_patient_id(Exports(spark, input_folder))
        .groupBy(*group_columns, PATIENT_ID_COLUMN)
        .agg(
            F.expr(
                "max(coalesce(n_pathimg, 0)) FILTER (WHERE pathimg = 'Yes') AS images"
            )
        )
        .groupBy(*group_columns, "images")
        .agg(F.count("*").alias("patients"), F.count("images").alias("imaged"))
    )
    window = Window.partitionBy(*group_columns)
    ranked = histogram.withColumns(
        {
            "so_far": F.sum("imaged").over(window.orderBy("images")),
            "half": F.sum("imaged").over(window) / 2,
        }
    )
    return ranked.groupBy(*group_columns).agg(
        F.expr("sum(patients) AS n_patients"),
        F.expr("sum(imaged) AS n_imaged"),
        F.expr("sum(imaged) / sum(patients) AS imaged_share"),
        F.expr("coalesce(sum(images * imaged), 0) AS n_images"),
        F.expr(
            "avg(images) FILTER (WHERE half BETWEEN so_far - imaged AND so_far) AS median_images"
        ),
        F.expr("max(images) AS max_images"),
    )


def approx_age_quantiles(
    spark: SparkSession,
    input_folder: InputFolders,
    percents: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute approximate percentiles of the four age columns per diagnosis group, over all registry rows."""
    probabilities = [percent / 100 for percent in percents]
    summaries = summarize_columns(
        load_or_build_registry(Exports(spark, input_folder)),
        AGE_COLUMNS,
        lambda name: {
            "n_values": F.count(name),
            "ages": F.percentile_approx(name, probabilities, QUANTILE_ACCURACY),
        },
        by=["dx_group"],
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(percents)), "ages")).alias(
        "pct", "approx_age"
    )
    return summaries.select("*", quantiles).select(
        "dx_group", "column_name", "pct", "n_values", "approx_age"
    )
