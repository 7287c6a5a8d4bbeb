"""Judging documents by simple counts and by their likeness to trusted text, with built-in functions only.

Tokens and pairs of tokens are hashed into buckets, and the trusted text and the raw corpus each give one
multinomial over them (Xie and others, "Data selection for language models via importance resampling", 2023).
A document's score is its log-likelihood ratio between the two, per n-gram. A fixed threshold then decides,
so the same document always gets the same verdict.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import (
    ColumnIsolator,
    array_literal,
    let,
    null_to_empty,
    sample_by_doc_id,
    with_fields,
)

N_BUCKETS = 2**15
MAX_TRUSTED_DOCUMENTS = 50_000

# Both multinomials give every bucket the mass of this many trusted n-grams, so rare n-grams count for little.
SMOOTHING = 5.0

# Below this score a document's n-grams are, on average, a fifth less likely in trusted text than in the corpus.
# It is not 0, because in a corpus without junk half of all documents would fall short of that by chance.
MIN_SCORE = math.log(0.8)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]++|[^\s\p{L}\p{M}\p{N}]++"


def _find_repeated_elements(
    values: Column, alike: Callable[[Column, Column], Column]
) -> Column:
    """Keep the elements of an array that are, once it is sorted, like one of their neighbours."""

    def among(ordered: Column) -> Column:
        places = F.sequence(F.lit(1), F.size(ordered) - 1)
        later = F.filter(
            places, lambda place: alike(ordered[place - 1], ordered[place])
        )
        both = let(
            later,
            lambda found: F.array_union(
                found, F.transform(found, lambda place: place - 1)
            ),
        )
        return F.when(
            F.size(ordered) > 1, F.transform(both, lambda place: ordered[place])
        ).otherwise(F.array())

    return let(F.sort_array(values), among)


def _count_repeated_words(words: Column) -> Column:
    """Count the words that lie in a window of three which occurs more than once.

    The windows are sorted as numbers, a hash above the position. Only those with a repeated hash are sorted
    again as text, which settles it exactly.
    """

    def window(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def spelled_out(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    def n_covered(starts: Column) -> Column:
        new_words = F.transform(
            starts,
            lambda start, index: F.least(F.lit(3), start - F.get(starts, index - 1)),
        )
        return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)

    all_starts = F.sequence(F.lit(0), F.size(words) - 3)
    keys = F.transform(
        all_starts,
        lambda start: F.shiftleft(F.xxhash64(*window(start)), 31).bitwiseOR(start),
    )
    suspects = _find_repeated_elements(
        keys, lambda one, other: F.shiftright(one.bitwiseXOR(other), 31) == 0
    )
    repeated = _find_repeated_elements(
        F.transform(suspects, spelled_out),
        lambda one, other: one["text"] == other["text"],
    )
    return F.when(
        F.size(words) > 3, let(F.sort_array(repeated["start"]), n_covered)
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Give a text's ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words are parted by ASCII white space. A duplicate line has a word and equals an earlier line.
    """
    text = null_to_empty(text)
    lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER_PATTERN)
    )

    def counted(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Splitting at one plain character is twice as fast as splitting at a class.
    return let(
        F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), ""),
        counted,
    )


def _tokens(text: Column | str) -> Column:
    """Runs of letters and digits, and runs of other signs. Case is kept, since shouting is a sign of junk."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(_TOKEN_PATTERN), 0)


def _hash_ngram_buckets(before: Column, token: Column) -> list[Column]:
    """The buckets of a token and of the pair that it ends. A text's first token counts as both."""
    return [
        hashed.bitwiseAND(N_BUCKETS - 1)
        for hashed in (F.xxhash64(token), F.xxhash64(before, token))
    ]


def count_ngrams(docs: DataFrame) -> list[int]:
    """Count the tokens and token pairs of all texts per bucket. Each task sends at most one row per bucket."""
    before = F.slice(F.array_prepend("tokens", None), 1, F.size("tokens")).alias(
        "before"
    )
    pairs = docs.select(_tokens("text").alias("tokens")).select(
        F.inline(F.arrays_zip(before, "tokens"))
    )
    buckets = pairs.select(
        F.explode(
            F.array(*_hash_ngram_buckets(F.col("before"), F.col("tokens")))
        ).alias("bucket")
    )
    counts = dict(buckets.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(N_BUCKETS)]


def compute_log_ratios(trusted: Sequence[int], raw: Sequence[int]) -> list[float]:
    """Give each bucket's log-likelihood ratio; all 0 if either side has no text."""
    n_trusted, n_raw = sum(trusted), sum(raw)
    if not n_trusted or not n_raw:
        return [0.0] * len(raw)
    floor = SMOOTHING / min(n_trusted, n_raw)
    return [
        round(math.log((t / n_trusted + floor) / (r / n_raw + floor)), 4)
        for t, r in zip(trusted, raw)
    ]


def mean_log_ratio(text: Column, ratios: Sequence[float]) -> Column:
    """Give the mean log-likelihood ratio of a text's n-grams; 0 if it has none."""
    table = array_literal(ratios, "double")

    def mean(tokens: Column) -> Column:
        def added(total: Column, place: Column) -> Column:
            single, pair = _hash_ngram_buckets(F.get(tokens, place - 1), tokens[place])
            return total + table[single] + table[pair]

        total = F.aggregate(F.sequence(F.lit(0), F.size(tokens) - 1), F.lit(0.0), added)
        return F.when(F.size(tokens) > 0, total / (2.0 * F.size(tokens))).otherwise(0.0)

    return let(_tokens(text), mean)


def select_trusted_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRUSTED_DOCUMENTS
) -> DataFrame:
    """Pick the documents of at most ``max_documents`` IDs that ``labels`` gives a ``quality`` of 1."""
    trusted_ids = sample_by_doc_id(
        labels.filter(F.col("quality") == 1).select("doc_id"), max_documents
    )
    return docs.join(trusted_ids, "doc_id", "left_semi")


def evaluate_quality(
    docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Add the columns of :func:`text_counts`, ``base_failed``, ``kept`` and ``score`` to every document.

    A document fails the base rules if it is short or mostly repeats. It is kept if it passes them and scores at
    least ``min_score``. The raw multinomial counts all of ``docs``, and no text is shuffled.

    Every row stays, repeats too. Null and empty texts have no words, score 0 and fail the base rules. Without
    trusted text all scores are 0, and the base rules alone decide.
    """
    ratios = compute_log_ratios(count_ngrams(trusted), count_ngrams(docs))
    own = ColumnIsolator(docs)
    counted = with_fields(own.hide(text="text"), text_counts(F.col("text")))
    scored = with_fields(
        counted, F.struct(mean_log_ratio(F.col("text"), ratios).alias("score"))
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    judged = scored.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("score") >= min_score),
        }
    )
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return own.restore(judged, *counts, "base_failed", "kept", "score")
