"""Generate a draft mapping sheet for a new export, for review by a curator.

Suggestions are based on existing mappings. Column names and codes are fuzzy-matched against existing sheets
and the codebook. Codes are also matched to registry codes with a similar frequency in the sources that are
already harmonized, which is how 'Localized' can map to 'No'.
"""

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.curation.sheets import CODE_SHEETS
from caseloom.functions.parsing import read_number
from caseloom.functions.text import WHITE_SPACE, normalize_column, quoted
from caseloom.operators.columns import union_by_name, get_string_columns
from caseloom.operators.joins import inner_join, left_join
from caseloom.operators.mapping import apply_rules
from caseloom.operators.spelling import match_by_trigram_similarity, with_similarity_key
from caseloom.operators.summaries import unpivot_columns
from caseloom.plans.rms import COHORTS
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.schemas import AGE_COLUMNS, REGISTRY_TABLE
from caseloom.sources.workspace import create_literal_df, checkpoint_to_parquet

# Ingestion metadata, which is not mapped to the registry.
METADATA_COLUMNS = ("row_no", "received_at")

# If a column's best target is already assigned, a fallback must score at least this fraction of the best score.
SECOND_CHOICE_WEIGHT = 0.75

# Frequency similarity has half the weight of string similarity and applies only to common codes.
FREQUENCY_WEIGHT = 0.5
COMMON_SHARE = 0.1

MIN_CONFIDENCE = 0.35

EXAMPLES_PER_TASK = 2_000


def _get_known_spellings(exports: Exports) -> DataFrame:
    """Return the known spellings of registry column names (with a null ``dest_value``) and their valid codes."""
    rules = exports.rules
    codebook = exports.rules.codebook
    names = [(name, name) for name in AGE_COLUMNS]
    codes = [
        (value, column, value)
        for column, values in codebook.items()
        for value in values
    ]
    codes += [
        (name, "dx_group", group.strip(WHITE_SPACE))
        for name, group in rules.outline("dx_outline")
        if group
    ]
    for sheet in CODE_SHEETS:
        for source_var, column in rules.new_names(sheet).items():
            names += [(source_var, column), (column, column)]
            codes += [
                (code, column, value)
                for code, value in rules.code_maps(sheet)[source_var].items()
            ]
    spellings = {(*name, None) for name in names} | {
        code for code in codes if code[2] in codebook.get(code[1], ())
    }
    typed_spellings = [
        (*entry, data_type)
        for data_type in ("String", "Code", "Float")
        for entry in spellings
        if entry[0]
        and entry[1]
        in exports.dictionary.names(target_table=REGISTRY_TABLE, data_type=data_type)
    ]
    return create_literal_df(
        exports.spark,
        typed_spellings,
        "spelling string, dest_var string, dest_value string, kind string",
    )


def _get_baseline_frequencies(exports: Exports) -> DataFrame:
    """Return each valid code's relative frequency within its column, across exports that have a mapping sheet."""
    rules = exports.rules
    codebook = exports.rules.codebook
    tables = {cohort: exports.read("rms_clinical", cohort=cohort) for cohort in COHORTS}
    tables["ose"] = exports.read("ose_clinical")
    recoded = [
        apply_rules(table, rules.code_maps(sheet), rules.new_names(sheet))
        for sheet, table in tables.items()
    ]
    observed_codes = union_by_name(
        unpivot_columns(
            table, [name for name in get_string_columns(table) if name in codebook]
        )
        for table in recoded
    )
    codes = [(column, value) for column, values in codebook.items() for value in values]
    valid_codes = create_literal_df(
        exports.spark, codes, "dest_var string, dest_value string"
    )
    counts = (
        inner_join(
            observed_codes.toDF(*valid_codes.columns), valid_codes, valid_codes.columns
        )
        .groupBy(*valid_codes.columns)
        .count()
    )
    share = F.col("count") / F.sum("count").over(Window.partitionBy("dest_var"))
    return counts.select(*valid_codes.columns, share.alias("usual_share"))


def _profile_column_values(export: DataFrame) -> DataFrame:
    """Return each column's distinct values, their relative frequencies and a score per dictionary type (``suits``).

    Ages parse as plausible numbers, identifiers have high cardinality and codes have low cardinality. Each column
    also gets a row representing its name, with a null value and the column's total non-null count.
    """
    string_df = export.select(
        *(F.col(quoted(name)).cast("string") for name in export.columns)
    )
    counts = (
        unpivot_columns(string_df, string_df.columns)
        .toDF("source_var", "source_value")
        .groupBy("source_var", "source_value")
    )
    counts = checkpoint_to_parquet(counts.agg(F.count("source_value").alias("n_rows")))
    total = F.greatest(F.sum("n_rows"), F.lit(1))
    is_age = read_number("source_value").between(0, MAX_PLAUSIBLE_AGE)
    age_ratio = F.sum(F.when(is_age, F.col("n_rows")).otherwise(0)) / total
    distinct_ratio = F.count("source_value") / total
    type_scores = F.map_from_arrays(
        F.lit(["Float", "String", "Code"]),
        F.array(age_ratio, distinct_ratio, 1 - distinct_ratio),
    )
    column_stats = counts.groupBy("source_var").agg(
        F.sum("n_rows").alias("total"), type_scores.alias("suits")
    )
    values = inner_join(counts.dropna(), F.broadcast(column_stats), "source_var")
    values = values.withColumn("share", F.col("n_rows") / F.col("total"))
    return union_by_name(
        [
            values,
            column_stats.withColumns({"n_rows": F.col("total"), "share": F.lit(1.0)}),
        ]
    ).drop("total")


def _compute_similarity(
    keyed_texts: DataFrame, known_spellings: DataFrame
) -> DataFrame:
    """Score each column's name, and one of its values per ``likeness_key``, against the known spellings.

    Identifiers and numbers differ mostly in trigrams absent from the known spellings, so one value represents many.
    """
    grouped = keyed_texts.groupBy(
        "source_var", F.isnull("source_value").alias("is_name"), "likeness_key"
    )
    examples = grouped.agg(F.min("text").alias("text"), F.sum("share").alias("share"))
    # Each example fans out to many known spellings in the join, so partition by row count rather than byte size.
    checkpointed = checkpoint_to_parquet(examples)
    repartitioned = checkpointed.repartition(
        checkpointed.count() // EXAMPLES_PER_TASK + 1, "likeness_key"
    )
    return (
        match_by_trigram_similarity(
            repartitioned,
            "text",
            F.broadcast(known_spellings),
            "spelling",
            keep_text=False,
        )
        .filter("is_name = (dest_value IS NULL) OR kind = 'Code'")
        .groupBy(
            "source_var",
            "is_name",
            "likeness_key",
            "share",
            "dest_var",
            "dest_value",
            "kind",
        )
        .agg(F.max("similarity").alias("similarity"))
    )


def _select_best_candidate(
    candidates: DataFrame, keys: list[str], candidate_column: str
) -> DataFrame:
    best = F.min(F.struct(-F.col("confidence"), candidate_column, "confidence")).alias(
        "best"
    )
    return (
        candidates.groupBy(*keys)
        .agg(best)
        .select(*keys, f"best.{candidate_column}", "best.confidence")
    )


def _score_column_mappings(similarities: DataFrame) -> list[Row]:
    """Score source columns against target columns, collecting at most one row per column pair.

    The column name has the same weight as all its values combined. A type mismatch reduces the score by up to half.
    """
    pair_keys = ["source_var", "dest_var", "kind", "suitability"]
    best_matches = similarities.groupBy(
        *pair_keys, "is_name", "likeness_key", "share"
    ).agg(F.max("similarity").alias("best"))
    confidence = F.expr(
        "round(sum(share * best) / 2 * (1 + suitability) / 2, 6) AS confidence"
    )
    return (
        best_matches.groupBy(*pair_keys).agg(confidence).drop("suitability").collect()
    )


def _match_one_to_one(scores: list[Row]) -> list[Row]:
    """Greedily match source and target columns one-to-one, in descending order of confidence."""
    matches, best_confidence = {}, {}
    for score in sorted(scores, key=lambda score: (-score.confidence, score)):
        is_unassigned = score.source_var not in matches and all(
            score.dest_var != other.dest_var for other in matches.values()
        )
        if (
            score.confidence
            >= SECOND_CHOICE_WEIGHT
            * best_confidence.setdefault(score.source_var, score.confidence)
            and is_unassigned
        ):
            matches[score.source_var] = score
    return list(matches.values())


def _select_code_mappings(
    codes: DataFrame, similarities: DataFrame, baseline_frequencies: DataFrame
) -> DataFrame:
    """Select the best value in the target column for each source code, combining string and frequency similarity."""
    code_keys = ["source_var", "source_value", "dest_var"]
    codes_with_baseline = codes.join(
        F.broadcast(baseline_frequencies), "dest_var", "left_semi"
    )
    normalized = codes_with_baseline.withColumn(
        "plain", normalize_column("source_value")
    )
    common_codes = (
        normalized.groupBy("source_var", "plain")
        .agg(F.sum("share").alias("share"))
        .filter(f"share >= {COMMON_SHARE}")
    )
    by_frequency = inner_join(
        inner_join(normalized.drop("share"), common_codes, ["source_var", "plain"]),
        baseline_frequencies,
        "dest_var",
    )
    frequency_ratio = F.least("share", "usual_share") / F.greatest(
        "share", "usual_share"
    )
    by_spelling = inner_join(
        codes.select(*code_keys, "likeness_key"),
        similarities,
        ["source_var", "likeness_key", "dest_var"],
    )
    candidates = union_by_name(
        [
            by_spelling,
            by_frequency.withColumn("similarity", FREQUENCY_WEIGHT * frequency_ratio),
        ]
    )
    mismatch_score = F.product(1 - F.col("similarity"))
    scores = candidates.groupBy(*code_keys, "dest_value").agg(
        F.round(1 - mismatch_score, 6).alias("confidence")
    )
    return left_join(
        codes,
        _select_best_candidate(
            scores.filter(F.col("confidence") >= MIN_CONFIDENCE),
            code_keys,
            "dest_value",
        ),
        code_keys,
    )


def draft_source_mapping(
    spark: SparkSession, input_folder: InputFolders, export: str = "solid_clinical"
) -> DataFrame:
    """Suggest a registry column for each column of an export, and a valid value for each of its codes.

    The output follows the mapping sheet format: a row with null values maps a column to its target. Every column
    and distinct value is listed, with nulls where there is no confident match. ``needs_rule`` is false when the
    suggested target accepts a column's values unchanged, as with ages and identifiers.
    """
    exports = Exports(spark, input_folder)
    known_spellings = _get_known_spellings(exports)
    profile = _profile_column_values(exports.read_whole(export).drop(*METADATA_COLUMNS))
    texts = profile.withColumn("text", F.coalesce("source_value", "source_var"))
    keyed_texts = checkpoint_to_parquet(
        with_similarity_key(texts, "text", known_spellings, "spelling")
    )
    names = keyed_texts.filter("source_value IS NULL")
    values = keyed_texts.drop("suits", "text")
    similarities = checkpoint_to_parquet(
        _compute_similarity(keyed_texts, known_spellings)
    )
    with_type_scores = inner_join(
        similarities, F.broadcast(names.select("source_var", "suits")), "source_var"
    )
    scores = _score_column_mappings(
        with_type_scores.withColumn("suitability", F.col("suits")[F.col("kind")])
    )
    matches = _match_one_to_one(scores)
    targets = create_literal_df(
        spark,
        matches,
        "source_var string, dest_var string, kind string, confidence double",
    )

    column_rules = left_join(names.drop("suits"), targets.drop("kind"), "source_var")
    codes = left_join(
        values.filter("source_value IS NOT NULL"),
        targets.drop("confidence"),
        "source_var",
    )
    target_similarities = (
        similarities.filter("NOT is_name")
        .dropna()
        .join(targets, ["source_var", "dest_var"], "left_semi")
    )
    code_rules = _select_code_mappings(
        codes,
        target_similarities,
        checkpoint_to_parquet(_get_baseline_frequencies(exports)),
    )
    return union_by_name([column_rules, code_rules]).selectExpr(
        *(
            "source_var",
            "source_value",
            "dest_var",
            "dest_value",
            "n_rows",
            "confidence",
        ),
        "coalesce(kind = 'Code', true) AS needs_rule",
    )
