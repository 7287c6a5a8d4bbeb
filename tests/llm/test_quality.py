import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from caseloom.llm.frames import read_table
from caseloom.llm.jobs import quality_verdicts
from caseloom.llm.quality import (
    SMOOTHING,
    evaluate_quality,
    text_counts,
    select_trusted_documents,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    assert_no_python_udfs,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


def reference_quality_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(table):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "b ",
        "b\n",
        "\n",
        "\r",
        "\x0b",
        "\xa0",
        "\x85",
        "😀",
        "<#",
        "A",
    ]
    texts = [
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=length % 60)) for length in range(400)),
    ]
    actual = (
        table(DOCS_SCHEMA, *enumerate(texts))
        .withColumn("n", text_counts(F.col("text")))
        .select("doc_id", "n.*")
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, *reference_quality_counts(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_score_is_mean_log_likelihood_ratio(table):
    def extract_ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text)
        return [*tokens, tokens[0], *zip(tokens, tokens[1:])]

    texts = ["the cat sat. " * 20, "the dog sat. " * 10, "BUY!!! the cat!!! " * 15]
    trusted_counts = Counter(extract_ngrams(texts[0]))
    raw_counts = Counter(ngram for text in texts for ngram in extract_ngrams(text))
    epsilon = SMOOTHING / trusted_counts.total()
    log_ratios = {
        ngram: math.log(
            (trusted_counts[ngram] / trusted_counts.total() + epsilon)
            / (raw_counts[ngram] / raw_counts.total() + epsilon)
        )
        for ngram in raw_counts
    }
    docs = table(DOCS_SCHEMA, *enumerate(texts))
    scores = [
        score
        for _, score in rows(
            evaluate_quality(docs, docs.filter("doc_id = 0")), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(
        [
            sum(map(log_ratios.get, extract_ngrams(text))) / len(extract_ngrams(text))
            for text in texts
        ],
        abs=1e-3,
    )


def test_held_out_predictions_match_labels(spark, sample_folder):
    docs, labels = (
        read_table(spark, sample_folder, name) for name in ("documents", "labels")
    )
    scored = evaluate_quality(
        docs, select_trusted_documents(docs, labels.filter("doc_id % 2 = 0"))
    )
    held_out = scored.join(labels, "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    confusion_matrix = Counter(rows(held_out, "quality", "kept"))
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False] > 0
    )
    assert_no_python_udfs(scored)
    assert get_executed_plan(scored.filter("kept")).count("aggregate(sequence") == 1


def test_sample_documents_match_reference_sql(spark, sample_folder):
    assert_matches_reference_sql(
        quality_verdicts(spark, sample_folder), "text_counts", sample_folder
    )


def test_handles_edge_case_rows_and_conflicting_columns(table):
    scored = evaluate_quality(
        with_conflicting_columns(table(DOCS_SCHEMA, *EDGE_CASE_ROWS), "KEPT", "tokens"),
        table(DOCS_SCHEMA),
    )
    n_words = [len((text or "").split()) for _, text in EDGE_CASE_ROWS]
    assert_rows_equal(
        scored.select("n_words", "kept", "score", "tokens"),
        [(n, n > 0, 0.0, "mine") for n in n_words],
    )
    assert (
        evaluate_quality(
            table(DOCS_SCHEMA), table(DOCS_SCHEMA, *EDGE_CASE_ROWS)
        ).count()
        == 0
    )
