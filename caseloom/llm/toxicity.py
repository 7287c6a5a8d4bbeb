"""Toxicity scoring with a linear classifier over naive Bayes-weighted character n-grams.

Each feature is a binary indicator for a hashed n-gram, scaled by its log-count ratio between toxic and clean
texts (Wang and Manning, "Baselines and bigrams", 2012). This effectively lowers the regularization penalty on
n-grams that naive Bayes finds informative. Character n-grams also match inflected and concatenated words.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from caseloom.llm.frames import map_texts, null_to_empty, sample_by_doc_id
from caseloom.sources.workspace import checkpoint_to_parquet

NGRAM_LENGTHS = range(4, 9)
BUCKET_BITS = 22
MAX_TRAINING_DOCUMENTS = 30_000

# Select n-grams that are significantly associated with the label (a G-test with a false positive rate of
# about 1 in 50,000), subject to these bounds on the feature count.
MIN_EVIDENCE = 18.0
MIN_FEATURES, MAX_FEATURES = 128, 2**16

_BUCKETS_PER_BLOCK = 2**13

# The 32-bit golden ratio constant used in multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_buckets(text: str) -> np.ndarray:
    """Hash each character n-gram of the lowercased, space-padded text, treating control characters as spaces."""
    code_points = np.maximum(
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4"), ord(" ")
    )
    hashes = code_points * _MULTIPLIER
    ngram_hashes = []
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint32(15) ^ code_points[length - 1 :]
        ) * _MULTIPLIER
        if length in NGRAM_LENGTHS:
            ngram_hashes.append(hashes)
    return np.concatenate(ngram_hashes) >> np.uint32(32 - BUCKET_BITS)


def _iter_feature_indices(
    slices: Iterator[pa.RecordBatch], buckets: np.ndarray
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield each batch with the features present in each text, as indices into the sorted ``buckets``."""
    is_feature = np.zeros(2**BUCKET_BITS, bool)
    is_feature[buckets] = True
    for batch in slices:
        text_buckets = map(ngram_buckets, batch["text"].to_pylist())
        yield batch, [
            np.searchsorted(buckets, np.unique(ids[is_feature.take(ids)]))
            for ids in text_buckets
        ]


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with a log-odds weight for the presence of each selected n-gram bucket."""

    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` for the full ``text``, from 0 (clean) to 1 (toxic).

        Every row is scored, including duplicates and null IDs, and no other column is read. Null and empty texts
        score the same as a text with no matching features. Does not shuffle.
        """

        def score_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, features in _iter_feature_indices(slices, self.buckets):
                log_odds = self.intercept + np.array(
                    [self.weights[idx].sum() for idx in features]
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.exp(-np.logaddexp(0, -log_odds)),
                    }
                )

        return map_texts(
            docs.select(F.col("doc_id").cast("long"), "text"),
            score_batches,
            "doc_id long, score double",
        )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> DataFrame:
    """Return ``text`` and ``toxic`` for a sample of at most ``max_documents`` documents labelled 0 or 1."""
    valid_labels = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    return (
        docs.select("doc_id", "text")
        .join(sample_by_doc_id(valid_labels, max_documents), "doc_id")
        .drop("doc_id")
    )


def _count_document_frequencies(
    slices: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count each bucket's clean and toxic document frequencies within one task and yield compressed blocks."""
    counts = np.zeros((2, 2**BUCKET_BITS), np.int32)
    for batch in slices:
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist()):
            counts[label][ngram_buckets(text)] += 1
    for start in range(0, 2**BUCKET_BITS, _BUCKETS_PER_BLOCK):
        block = zlib.compress(
            counts[:, start : start + _BUCKETS_PER_BLOCK].tobytes(), 1
        )
        yield pa.record_batch({"start": [start], "counts": [block]})


def _sum_block_counts(blocks: pa.Table) -> pa.Table:
    partial_counts = (
        np.frombuffer(zlib.decompress(block.as_buffer()), np.int32)
        for block in blocks["counts"]
    )
    clean, toxic = sum(
        partial_counts, np.zeros(2 * _BUCKETS_PER_BLOCK, np.int64)
    ).reshape(2, -1)
    nonzero = np.flatnonzero(clean | toxic)
    return pa.table(
        {
            "bucket": blocks["start"][0].as_py() + nonzero,
            "clean": clean[nonzero],
            "toxic": toxic[nonzero],
        }
    )


def _log_count_ratios(
    examples: DataFrame, n_clean: int, n_toxic: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their sorted buckets and log-count ratios."""
    blocks = map_texts(
        examples, _count_document_frequencies, "start long, counts binary"
    )
    counts = blocks.groupBy("start").applyInArrow(
        _sum_block_counts, "bucket long, clean long, toxic long"
    )
    clean = F.col("clean")
    toxic = F.col("toxic")
    n_total = n_clean + n_toxic
    doc_fraction = (clean + toxic) / n_total
    cells = [(clean, n_clean * doc_fraction), (toxic, n_toxic * doc_fraction)]
    cells += [
        (n_clean - clean, n_clean * (1 - doc_fraction)),
        (n_toxic - toxic, n_toxic * (1 - doc_fraction)),
    ]
    g_statistic = 2 * sum(
        F.when(obs > 0, obs * F.log(obs / expected)).otherwise(0)
        for obs, expected in cells
    )
    ratio = F.log((toxic / n_toxic + 1 / n_total) / (clean / n_clean + 1 / n_total))
    bucket_stats = counts.select(
        "bucket", ratio.alias("ratio"), g_statistic.alias("evidence")
    )

    def select_top_features(candidates: DataFrame, n_features: int) -> pa.Table:
        return (
            candidates.orderBy(F.desc("evidence"), "bucket")
            .limit(n_features)
            .toArrow()
            .sort_by("bucket")
        )

    selected = select_top_features(
        bucket_stats.where(F.col("evidence") >= MIN_EVIDENCE), MAX_FEATURES
    )
    if len(selected) < MIN_FEATURES:
        selected = select_top_features(bucket_stats, MIN_FEATURES)
    return selected["bucket"].to_numpy().astype(np.uint32), selected["ratio"].to_numpy()


def _scaled_features(
    examples: DataFrame, buckets: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_type = to_arrow_type(VectorUDT.sqlType())

    def vectorize_batches(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, features in _iter_feature_indices(slices, buckets):
            sparse = [
                {"type": 0, "size": len(buckets), "indices": idx, "values": ratios[idx]}
                for idx in features
            ]
            yield pa.record_batch(
                {"label": batch["label"], "features": pa.array(sparse, vector_type)}
            )

    return map_texts(
        examples,
        vectorize_batches,
        StructType().add("label", "integer").add("features", VectorUDT()),
    )


def train_toxicity(
    labelled: DataFrame, regularization: float = 0.002, max_iter: int = 80
) -> ToxicityModel:
    """Fit the classifier on ``text`` with the binary (0 or 1) label ``toxic``.

    Examples are deduplicated, null texts are treated as empty, and other labels are ignored. Unless both classes
    are present, the model returns a constant score, which is below 0.5 unless all examples are toxic.
    """
    valid = labelled.where(F.col("toxic").isin(0, 1))
    examples = checkpoint_to_parquet(
        valid.select(
            null_to_empty("text").alias("text"),
            F.col("toxic").cast("int").alias("label"),
        ).distinct()
    )
    n_clean, n_toxic = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (0, 1))
    ).first()
    buckets = np.empty(0, np.uint32)
    ratios = np.empty(0)
    if n_clean and n_toxic:
        buckets, ratios = _log_count_ratios(examples, n_clean, n_toxic)
    if not len(buckets):
        return ToxicityModel(buckets, ratios, math.log((n_toxic + 0.5) / (n_clean + 1)))
    estimator = LogisticRegression(
        regParam=regularization, maxIter=max_iter, tol=1e-5, standardization=False
    )
    model = estimator.fit(
        checkpoint_to_parquet(_scaled_features(examples, buckets, ratios))
    )
    return ToxicityModel(
        buckets, model.coefficients.toArray() * ratios, model.intercept
    )
