import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from caseloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from caseloom.llm.probminhash import (
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    replace_random_words,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows


def shingle_weights(text):
    words = text.lower().split()
    counts = Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def reference_probability_jaccard(x, y):
    common = x.keys() & y.keys()
    if set(x.values()) == set(y.values()) == {1}:
        return len(common) / len(x | y)
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in common
    )


def cluster_by_brute_force(texts):
    weights, labels = [shingle_weights(text) for text in texts], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (
            labels[i] != labels[j]
            and reference_probability_jaccard(weights[i], weights[j]) >= 0.8
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


@pytest.mark.parametrize(
    "one, other",
    [
        (prose(1), replace_random_words(prose(1), 1, 3)),
        (
            f"{prose(2, 20)} {'a b ' * 200}",
            f"{prose(2, 30)} {'a b ' * 4} {prose(2, 30)}",
        ),
        ("Two words", "two\nWORDS"),
    ],
)
def test_signature_match_rate_approximates_exact_similarity(one, other):
    expected = reference_probability_jaccard(
        shingle_weights(one), shingle_weights(other)
    )
    weighted = build_weighted_shingles(pa.array([one, other]), 5)
    _, left_idx, right_idx = np.intersect1d(
        weighted.shingles.row(0), weighted.shingles.row(1), return_indices=True
    )
    assert probability_jaccard(
        weighted.weights.row(0)[left_idx], weighted.weights.row(1)[right_idx]
    ) == pytest.approx(expected)
    left_signature, right_signature = compute_signatures(weighted, 4096)
    assert np.mean(left_signature == right_signature) == pytest.approx(
        expected, abs=0.03
    )


def test_signature_is_independent_of_other_texts_in_batch():
    single = compute_signatures(build_weighted_shingles(pa.array([prose(1)]), 5), 64)
    batched = compute_signatures(
        build_weighted_shingles(pa.array(["", prose(1), LONG_TEXT]), 5), 64
    )
    assert np.array_equal(single[0], batched[1])


@pytest.mark.parametrize("block_bytes", [2**21, 2**14])
def test_clusters_match_brute_force(table, block_bytes):
    dense_cluster = [
        replace_random_words(prose("crowd"), seed, seed % 5) for seed in range(150)
    ]
    chain = [prose("chain")]
    for step in range(20):
        chain.append(replace_random_words(chain[-1], step, 2))
    templated = [
        f"{prose('passage', 100)} {prose(seed, 12 + seed % 20)}" for seed in range(80)
    ]
    templated_variants = [replace_random_words(text, 0, 1) for text in templated[::9]]
    repetitive = [
        f"{prose('chorus', 8)} " * n_repeats + prose("verse", 12)
        for n_repeats in (1, 2, 3, 40)
    ]
    texts = [
        *map(prose, range(100, 130)),
        *templated,
        *dense_cluster[::-1],
        *chain[::2],
        *chain[1::2],
        *templated_variants,
        *repetitive,
    ]
    labels = cluster_by_brute_force(texts)
    actual = cluster_near_duplicates(
        table(DOCS_SCHEMA, *enumerate(texts)), SimilarityConfig(block_bytes=block_bytes)
    )
    expected = [
        (doc_id, label, labels.count(label), doc_id == label)
        for doc_id, label in enumerate(labels)
    ]
    assert_rows_equal(actual.drop("digest"), expected)


def test_similarity_threshold_is_inclusive(table):
    words = prose("edge", 104).split()
    other_words = prose("other edge", 104).split()
    texts = [
        " ".join(words),
        " ".join(words[:84]),
        " ".join(other_words),
        " ".join(other_words[:83]),
    ]
    assert rows(
        drop_near_duplicates(table(DOCS_SCHEMA, *enumerate(texts))), "doc_id"
    ) == [(0,), (2,), (3,)]


def test_handles_edge_case_rows_and_conflicting_columns(table):
    docs = table(
        DOCS_SCHEMA,
        *EDGE_CASE_ROWS,
        (8, replace_random_words(LONG_TEXT, 1, 100)),
        (9, prose(6)),
    )
    docs = with_conflicting_columns(docs, "digest", "node", "kept", "size")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "digest") == [
        (doc_id, "mine") for doc_id in (1, 4, 5, 5, 9)
    ]
    assert cluster_near_duplicates(table(DOCS_SCHEMA)).count() == 0
