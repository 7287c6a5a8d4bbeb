"""Apply mapping sheets and report unmapped values and unused rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import (
    select_existing_columns,
    union_by_name,
    get_string_columns,
    with_constants,
)
from caseloom.operators.joins import anti_join, inner_join, left_join
from caseloom.operators.mapping import apply_rules
from caseloom.operators.summaries import unpivot_columns
from caseloom.plans.core import CODED_COLUMNS
from caseloom.plans.rms import COHORTS
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.metadata import Rule
from caseloom.sources.workspace import create_literal_df

CODE_SHEETS = ("ose", "trial", "pooled", "core")
_RULE_KEY = ["sheet", "source_var", "source_value"]
_RULE_KEY_SCHEMA = "sheet string, source_var string, source_value string"


def recode_core_by_rules(
    spark: SparkSession,
    input_folder: InputFolders,
    sheet: str = "core",
    columns: Sequence[str] = ("record_id", *CODED_COLUMNS),
) -> DataFrame:
    """Apply a sheet's rules to the core export's ``columns`` and count the changed values in each row."""
    exports = Exports(spark, input_folder)
    df = exports.read("core_patients").select(
        "row_no", *columns, F.struct(*columns).alias("before")
    )
    n_changed_sql = " + ".join(
        f"IF({name} <=> before.{name}, 0, 1)" for name in columns
    )
    return (
        apply_rules(df, exports.rules.code_maps(sheet))
        .withColumn("n_changed", F.expr(n_changed_sql))
        .drop("before")
    )


def stack_listed_columns(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Union the muscle tumour cohorts, selecting only the columns in each cohort's allowlist."""
    exports = Exports(spark, input_folder)

    def select_allowed_columns(cohort: str) -> DataFrame:
        allowed_columns = exports.rules.column_list(f"{cohort}_columns")
        return select_existing_columns(
            exports.read("rms_clinical", cohort=cohort),
            ["row_no", "cohort", *allowed_columns],
        )

    return union_by_name(
        map(select_allowed_columns, COHORTS),
        exports.read("rms_clinical").drop("received_at").schema,
    )


def _get_tables_by_sheet(exports: Exports) -> list[tuple[str, DataFrame]]:
    """Return (sheet name, DataFrame) pairs for the data each code sheet applies to."""
    return [
        ("ose", exports.read("ose_clinical")),
        ("trial", exports.read("rms_clinical", cohort="trial")),
        ("pooled", exports.read("rms_clinical", cohort="pooled").drop("event_type")),
        ("pooled", exports.read("rms_events").select("event_type", "received_at")),
        ("core", exports.read("core_patients")),
    ]


def _count_source_values(exports: Exports, rules: Sequence[Rule]) -> DataFrame:
    """Return the row count and earliest ``received_at`` per value (including null) of the rules' source columns."""
    rule_columns = {(rule.sheet, rule.source_var) for rule in rules}
    unpivoted_dfs = []
    for sheet, df in _get_tables_by_sheet(exports):
        columns = [
            name for name in get_string_columns(df) if (sheet, name) in rule_columns
        ]
        unpivoted_dfs.append(
            with_constants(
                unpivot_columns(df, columns, keep=["received_at"]), sheet=sheet
            )
        )
    return (
        union_by_name(unpivoted_dfs)
        .groupBy(
            "sheet",
            F.col("column_name").alias("source_var"),
            F.col("value").alias("source_value"),
        )
        .agg(F.count("*").alias("n_rows"), F.min("received_at").alias("first_received"))
    )


def _get_code_rules(exports: Exports) -> list[Rule]:
    return [rule for rule in exports.rules.rules if rule.sheet in CODE_SHEETS]


def _key(rule: Rule) -> tuple[str, str | None, str | None]:
    return rule.sheet, rule.source_var, rule.source_value


def unmapped_source_values(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Return the values of recoded columns that match neither a mapping rule nor a valid registry code."""
    exports = Exports(spark, input_folder)
    rules = [rule for rule in _get_code_rules(exports) if rule.source_value is not None]
    targets = {(rule.sheet, rule.source_var): rule.dest_var for rule in rules}
    codebook = exports.rules.codebook
    valid_codes = [
        (*column_key, value)
        for column_key, target in targets.items()
        for value in codebook.get(target, ())
    ]
    known_df = create_literal_df(
        spark, [*map(_key, rules), *valid_codes], _RULE_KEY_SCHEMA
    )
    targets_df = create_literal_df(
        spark,
        [(*column_key, target) for column_key, target in targets.items()],
        "sheet string, source_var string, dest_var string",
    )
    unmapped_df = anti_join(
        _count_source_values(exports, rules).filter(F.isnotnull("source_value")),
        known_df,
        _RULE_KEY,
    )
    return inner_join(unmapped_df, targets_df, ["sheet", "source_var"]).selectExpr(
        "sheet",
        "source_var",
        "source_value AS raw_value",
        "dest_var",
        "n_rows",
        "first_received",
    )


def mapping_rule_usage(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Count each code rule's matches and label it 'used', 'unused' or 'overridden' (by a later rule)."""
    exports = Exports(spark, input_folder)
    rules = _get_code_rules(exports)
    active_rules = {_key(rule): rule for rule in rules}
    rules_df = create_literal_df(
        spark,
        [
            (
                rule.row_no,
                *_key(rule),
                rule.dest_value,
                active_rules[_key(rule)] is not rule,
            )
            for rule in rules
        ],
        f"rule_row bigint, {_RULE_KEY_SCHEMA}, dest_value string, overridden boolean",
    )
    matched_df = inner_join(
        _count_source_values(exports, rules),
        create_literal_df(spark, active_rules, _RULE_KEY_SCHEMA),
        _RULE_KEY,
    )
    return left_join(rules_df, matched_df, _RULE_KEY).selectExpr(
        "rule_row",
        *_RULE_KEY,
        "dest_value",
        "coalesce(n_rows, 0) AS n_matches",
        "CASE WHEN overridden THEN 'overridden' WHEN n_rows IS NULL THEN 'unused' ELSE 'used' END AS status",
    )
