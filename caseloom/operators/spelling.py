"""Fuzzy matching of misspelt names against a vocabulary."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.text import normalize_column, to_sql_literal


def match_by_edit_distance(
    df: DataFrame,
    column: str,
    vocab_df: DataFrame,
    vocab_column: str,
    max_distance: int,
) -> DataFrame:
    """Join each row to every vocabulary entry within ``max_distance`` edits, adding ``distance``.

    Case and surrounding whitespace are ignored. An unmatched row is kept once, with nulls. A string
    is compared only with vocabulary entries whose length is close enough to allow a match.
    """
    length = F.length("_name")
    candidates_df = vocab_df.withColumn(
        "_name", normalize_column(vocab_column)
    ).withColumn(
        "_length", F.explode(F.sequence(length - max_distance, length + max_distance))
    )
    distance = F.levenshtein("_text", "_name", max_distance)
    join_condition = (F.length("_text") == F.col("_length")) & (distance >= 0)
    joined_df = df.withColumn("_text", normalize_column(column)).join(
        candidates_df, join_condition, "left"
    )
    return joined_df.withColumn("distance", distance).drop("_text", "_name", "_length")


def trigrams(column: str) -> Column:
    """Return a string's distinct character trigrams. A typo affects only a few of them.

    Case is ignored, and punctuation is treated as a word separator.
    """
    words = F.regexp_replace(
        F.concat(F.lit(" "), normalize_column(column), F.lit(" ")),
        r"[\s\p{Punct}]+",
        "  ",
    )
    return F.array_distinct(F.regexp_extract_all(words, F.lit("(?s)(?=(.{3})).")))


def with_similarity_key(
    df: DataFrame, column: str, vocab_df: DataFrame, vocab_column: str
) -> DataFrame:
    """Add a ``likeness_key``, shared only by strings that are equally similar to each entry of a small vocabulary.

    The key is a hash of the string's trigram count and the trigrams that it shares with the vocabulary.
    """
    vocab_trigrams = [
        to_sql_literal(row[0])
        for row in vocab_df.select(F.explode(trigrams(vocab_column)))
        .distinct()
        .collect()
    ]
    shared_trigrams = f"filter(_trigrams, trigram -> trigram IN ({', '.join(vocab_trigrams) or 'NULL'}))"
    key = F.expr(
        f"unhex(md5(size(_trigrams) || '|' || array_join(sort_array({shared_trigrams}), '')))"
    )
    return (
        df.withColumn("_trigrams", trigrams(column))
        .withColumn("likeness_key", key)
        .drop("_trigrams")
    )


def match_by_trigram_similarity(
    df: DataFrame,
    column: str,
    vocab_df: DataFrame,
    vocab_column: str,
    blocking_keys: Sequence[str] = (),
    keep_text: bool = True,
) -> DataFrame:
    """Join distinct rows to the vocabulary entries with which they share trigrams, adding ``similarity``.

    Similarity is the Dice coefficient of the two trigram sets: 1 for the same words. Only rows with equal
    ``blocking_keys`` are compared. If the rows are distinct without ``column``, disable ``keep_text``
    to avoid copying a long string for each shared trigram.
    """

    def explode_trigrams(
        input_df: DataFrame, text_column: str, count_column: str
    ) -> DataFrame:
        trigrams_df = input_df.withColumn("_trigrams", trigrams(text_column))
        return trigrams_df.withColumn(count_column, F.size("_trigrams")).withColumn(
            "_trigrams", F.explode("_trigrams")
        )

    joined_df = explode_trigrams(df, column, "_n_text").join(
        explode_trigrams(vocab_df, vocab_column, "_n_name"),
        [*blocking_keys, "_trigrams"],
    )
    pairs = joined_df.groupBy(
        *joined_df.drop("_trigrams", *([] if keep_text else [column])).columns
    )
    return pairs.agg(F.expr("2 * count(*) / (_n_text + _n_name) AS similarity")).drop(
        "_n_text", "_n_name"
    )
