"""Dry-run mapping sheet changes to preview their impact on the registry."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name, with_constants
from caseloom.operators.summaries import unpivot_columns
from caseloom.plans.registry import get_unmerged_records
from caseloom.session import map_concurrently
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import Codebook
from caseloom.sources.schemas import PATIENT_KEY

COMPARED_COLUMNS = (
    *("sex", "race", "ethnicity", "last_vital_status", "first_event_type"),
    *("dx_group", "dx_code", "dx_name", "metastasis_diagnosis"),
)

# The note curators use to flag a rule as disputed.
DISPUTED = "ask the site"


def _is_allowed(codebook: Codebook) -> Column:
    checks = (
        F.when(F.col("column_name") == name, F.col("value").isin(codes))
        for name, codes in codebook.items()
        if name in COMPARED_COLUMNS
    )
    return F.isnull("value") | F.coalesce(*checks, F.lit(True))


def compare_sheets(exports: Exports, proposed_rules: DataFrame) -> DataFrame:
    """Count patients per value under the current and proposed sheets, returning only the affected values.

    IDs and duplicate rows do not affect these counts, so the merge is skipped.
    """
    scenarios = {False: exports, True: exports.with_table("map_rules", proposed_rules)}

    def get_patient_values(is_after: bool) -> DataFrame:
        records = get_unmerged_records(scenarios[is_after]).dropna(subset=PATIENT_KEY)
        return with_constants(
            unpivot_columns(records, COMPARED_COLUMNS, keep=PATIENT_KEY),
            is_after=is_after,
        )

    patient_values = (
        union_by_name(map_concurrently(exports.spark, get_patient_values, scenarios))
        .groupBy(*PATIENT_KEY, "column_name", "value")
        .agg(
            F.expr("bool_or(NOT is_after) AS before"),
            F.expr("bool_or(is_after) AS after"),
        )
    )
    counts = patient_values.groupBy("source_project", "column_name", "value").agg(
        F.expr("count_if(before) AS n_before"),
        F.expr("count_if(after) AS n_after"),
        F.expr("count_if(NOT after) AS n_lost"),
        F.expr("count_if(NOT before) AS n_gained"),
    )
    allowed_before, allowed_after = (
        _is_allowed(scenario.rules.codebook) for scenario in scenarios.values()
    )
    comparison = counts.withColumns(
        {"allowed_before": allowed_before, "allowed_after": allowed_after}
    )
    return comparison.filter(
        "n_lost > 0 OR n_gained > 0 OR allowed_before != allowed_after"
    )


def preview_rule_changes(
    spark: SparkSession, input_folder: InputFolders, proposal_folder: str | None = None
) -> DataFrame:
    """Preview which values the proposed sheets would add, remove or invalidate, without writing any output.

    ``proposal_folder`` contains the proposed ``map_rules``. By default, the proposal is to drop the disputed rules.
    """
    exports = Exports(spark, input_folder)
    proposed_rules = Exports(spark, proposal_folder or input_folder).as_delivered(
        "map_rules"
    )
    if proposal_folder is None and "notes" in proposed_rules.columns:
        proposed_rules = proposed_rules.filter(~F.col("notes").eqNullSafe(DISPUTED))
    return compare_sheets(exports, proposed_rules)
