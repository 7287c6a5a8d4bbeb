"""Latent semantic analysis of passages: hashed TF-IDF, reduced by a distributed randomised SVD.

The passage-term matrix ``A`` is never materialised. The first pass builds a small basis from a random sketch of its
rows, and each later pass multiplies that basis by ``A'A``. Every pass scans all texts and sums the per-partition
results in a shuffle (Halko, Martinsson and Tropp, "Finding structure with randomness", 2011).
The size of the basis is independent of the corpus size.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import map_texts
from caseloom.llm.words import (
    RaggedArray,
    hash_words,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)

N_TERMS = 2**15
N_DIMENSIONS = 128
OVERSAMPLING = 8
N_PASSES = 2

# A passage is two consecutive strides of words, so any span of up to 17 words is fully contained in some passage.
STRIDE = 16

_DRAWS_PER_PASSAGE = 2
_TERMS_PER_BLOCK = 2**9
_STRIDE_BATCH_SIZE = 512

# Terms in more than this many strides of a batch are summed one at a time; rarer ones are vectorised across terms.
_SMALL_STRIDE_COUNT = 64


class Passages(NamedTuple):
    """Overlapping passages that fully cover a batch of texts."""

    strides: np.ndarray
    first_stride: np.ndarray
    text: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, words: RaggedArray) -> "Passages":
        """Build passages from hashed words. Empty slots in a stride hold the padding value ``N_TERMS``.

        Terms are deduplicated within each stride, so that a repeated word cannot dominate.
        """
        n_strides = np.maximum(-(-words.lengths // STRIDE), 2) * (words.lengths > 0)
        stride_offsets = lengths_to_offsets(n_strides)
        strides = np.full(stride_offsets[-1] * STRIDE, N_TERMS)
        strides[concat_ranges(stride_offsets[:-1] * STRIDE, words.lengths)] = _terms(
            words
        )
        strides = np.sort(strides.reshape(-1, STRIDE), axis=1)
        strides[:, 1:][strides[:, 1:] == strides[:, :-1]] = N_TERMS
        n_passages = np.maximum(n_strides - 1, 0)
        starts = STRIDE * concat_ranges(0, n_passages)
        return cls(
            strides,
            concat_ranges(stride_offsets[:-1], n_passages),
            lengths_to_row_indices(n_passages),
            starts,
        )

    @property
    def terms(self) -> np.ndarray:
        """Term IDs, with one row per passage."""
        return np.hstack(
            [self.strides[self.first_stride], self.strides[self.first_stride + 1]]
        )

    def sums(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage."""
        sums = np.zeros((len(self.strides), term_vectors.shape[1]), np.float32)
        for start in range(0, len(sums), _STRIDE_BATCH_SIZE):
            for terms in self.strides[start : start + _STRIDE_BATCH_SIZE].T:
                sums[start : start + _STRIDE_BATCH_SIZE] += term_vectors.take(
                    terms, axis=0
                )
        return (sums[:-1] + sums[1:])[self.first_stride]

    def squared_lengths(self, idf: np.ndarray) -> np.ndarray:
        """Return the squared L2 norm of each passage's TF-IDF vector. A term in both strides weighs twice its IDF."""
        terms = np.sort(self.terms.astype(np.int32), axis=1)
        squares = (idf**2).take(terms)
        return squares.sum(axis=1) + 2 * (
            squares[:, 1:] * (terms[:, 1:] == terms[:, :-1])
        ).sum(axis=1)

    def add_to_terms(self, vectors: np.ndarray, totals: np.ndarray) -> None:
        """Add each passage's vector to its terms' rows of ``totals``, in place. The transpose of :meth:`sums`."""
        padded_vectors = np.zeros((len(self.strides) + 1, vectors.shape[1]), np.float32)
        padded_vectors[self.first_stride + 1] = vectors
        by_stride = padded_vectors[:-1] + padded_vectors[1:]
        terms = self.strides.ravel()
        postings = (
            np.argsort(terms.astype(np.min_scalar_type(N_TERMS)), kind="stable")
            // STRIDE
        )
        counts = np.bincount(terms, minlength=N_TERMS)[:N_TERMS]
        offsets = lengths_to_offsets(counts)
        for term in np.flatnonzero(counts > _SMALL_STRIDE_COUNT):
            stride_ids = postings[offsets[term] : offsets[term + 1]]
            for start in range(0, len(stride_ids), _STRIDE_BATCH_SIZE):
                totals[term] += np.einsum(
                    "ij->j",
                    by_stride.take(
                        stride_ids[start : start + _STRIDE_BATCH_SIZE], axis=0
                    ),
                )
        rare_terms = np.flatnonzero((counts > 0) & (counts <= _SMALL_STRIDE_COUNT))
        rare_terms = rare_terms[np.argsort(-counts[rare_terms])]
        for start in range(0, len(rare_terms), _STRIDE_BATCH_SIZE):
            batch_terms = rare_terms[start : start + _STRIDE_BATCH_SIZE]
            batch_offsets = offsets[batch_terms]
            batch_counts = counts[batch_terms]
            sums = totals.take(batch_terms, axis=0)
            for i in range(batch_counts[0]):
                positions = batch_offsets[batch_counts > i] + i
                sums[: len(positions)] += by_stride.take(postings[positions], axis=0)
            totals[batch_terms] = sums

    def directions(self, term_vectors: np.ndarray) -> np.ndarray:
        """Return the L2-normalised embedding of each passage."""
        sums = self.sums(term_vectors)
        sums /= np.sqrt(
            np.maximum(np.einsum("ij,ij->i", sums, sums), np.float32(1e-30))
        )[:, None]
        return sums


def count_shared_terms(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the distinct terms that each row of ``left`` has in common with the same row of ``right``."""
    # The lowest bit encodes the side, so after sorting a shared term is an adjacent pair differing only in that bit.
    tagged_terms = np.sort(np.hstack([2 * left, 2 * right + (right < N_TERMS)]), axis=1)
    return np.count_nonzero(tagged_terms[:, 1:] ^ tagged_terms[:, :-1] == 1, axis=1)


def _terms(words: RaggedArray) -> np.ndarray:
    return (words.values & np.uint64(N_TERMS - 1)).view(np.int64)


def sort_by_idf(queries: RaggedArray, term_vectors: np.ndarray) -> RaggedArray:
    """Sort the words of each query by descending IDF, which is the norm of their term vectors."""
    idf = np.sqrt(np.einsum("ij,ij->i", term_vectors, term_vectors))
    return RaggedArray(
        queries.values[np.lexsort((-idf[_terms(queries)], queries.owners))],
        queries.offsets,
    )


def _count_terms(slices: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute document frequencies for one partition. Two extra entries hold its text and word counts."""
    counts = np.zeros(N_TERMS + 2, np.int64)
    for batch in slices:
        words = hash_words(batch["text"])
        cells = np.sort((words.owners * N_TERMS + _terms(words)).astype(np.int32))
        counts[:N_TERMS] += np.bincount(
            cells[np.diff(cells, prepend=-1) > 0] % N_TERMS, minlength=N_TERMS
        )
        counts[N_TERMS:] += len(batch), len(words.values)
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"term": nonzero_indices, "n": counts[nonzero_indices]})


def _compute_corpus_statistics(texts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Return each term's document frequency, the total text count and the total word count."""
    partial_counts = map_texts(texts.select("text"), _count_terms, "term long, n long")
    totals = partial_counts.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(N_TERMS + 2, np.int64)
    counts[totals["term"].to_numpy()] = totals["n"].to_numpy()
    return counts[:N_TERMS], int(counts[-2]), int(counts[-1])


def _compute_row_sketch(
    texts: DataFrame, idf: np.ndarray, n_columns: int
) -> np.ndarray:
    """Return ``A'`` times a sparse random matrix. Each passage is hashed to signed columns, seeded by ``lot``."""

    def sketch_batch(
        batch: pa.RecordBatch, passages: Passages, product: np.ndarray
    ) -> None:
        scales = np.sqrt(
            batch["weight"].to_numpy()[passages.text] / passages.squared_lengths(idf)
        ).astype(np.float32)
        hashes = (batch["lot"].to_numpy()[passages.text] + passages.start).view(
            np.uint64
        )
        row_offsets = passages.terms * n_columns
        for _ in range(_DRAWS_PER_PASSAGE):
            hashes = mix64(hashes)
            columns, is_negative = np.divmod(
                (hashes % np.uint64(2 * n_columns)).view(np.int64), 2
            )
            signed_scales = np.repeat(
                np.where(is_negative, -scales, scales), 2 * STRIDE
            )
            np.add.at(
                product.reshape(-1),
                (row_offsets + columns[:, None]).ravel(),
                signed_scales,
            )

    return _sum_by_term(texts, sketch_batch, n_columns) * idf[:, None]


def _compute_gram_product(
    texts: DataFrame, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Return ``A'A @ basis``. Each row of ``A`` is a passage's TF-IDF vector, scaled to norm ``sqrt(weight)``."""
    broadcast_basis = texts.sparkSession.sparkContext.broadcast(basis * idf[:, None])

    def multiply_batch(
        batch: pa.RecordBatch, passages: Passages, product: np.ndarray
    ) -> None:
        scales = batch["weight"].to_numpy()[passages.text] / passages.squared_lengths(
            idf
        )
        vectors = passages.sums(broadcast_basis.value)
        vectors *= scales.astype(np.float32)[:, None]
        passages.add_to_terms(vectors, product)

    totals = _sum_by_term(texts, multiply_batch, basis.shape[1])
    broadcast_basis.destroy()
    return totals * idf[:, None]


def _sum_by_term(
    texts: DataFrame,
    add_batch: Callable[[pa.RecordBatch, Passages, np.ndarray], None],
    n_columns: int,
) -> np.ndarray:
    """Aggregate all batches of ``texts`` with ``add_batch`` into a matrix with one row per term."""

    def aggregate_partition(
        slices: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros((N_TERMS + 1, n_columns), np.float32)
        for batch in slices:
            add_batch(batch, Passages.of(hash_words(batch["text"])), product)
        for start in range(0, N_TERMS + 1, _TERMS_PER_BLOCK):
            yield pa.record_batch(
                {
                    "start": [start],
                    "part": [product[start : start + _TERMS_PER_BLOCK].tobytes()],
                }
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part.as_buffer(), np.float32).astype(np.float64)
            for part in partials["part"]
        )
        return pa.table(
            {
                "start": partials["start"][:1],
                "part": [total.astype(np.float32).tobytes()],
            }
        )

    schema = "start long, part binary"
    # Each task emits a full-size matrix, so coalesce to one task per core to bound the shuffle for any corpus size.
    partials = map_texts(
        texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism),
        aggregate_partition,
        schema,
    )
    blocks = (
        partials.groupBy("start")
        .applyInArrow(merge_partials, schema)
        .toArrow()
        .sort_by("start")
    )
    return np.frombuffer(b"".join(blocks["part"].to_pylist()), np.float32).reshape(
        -1, n_columns
    )


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Return a tall matrix's left singular vectors by descending singular value, dropping negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh((matrix.T @ matrix).astype(np.float64))
    significant = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return matrix @ (
        eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])
    ).astype(np.float32)


def compute_singular_vectors(
    texts: DataFrame,
    idf: np.ndarray,
    n_dimensions: int,
    n_passes: int = N_PASSES,
    basis: np.ndarray | None = None,
) -> np.ndarray:
    """Return up to ``n_dimensions`` right singular vectors of the passage-term matrix of (``text``, ``weight``) rows.

    Power iteration starts from ``basis``, or from a random Gaussian matrix if none is given.
    """
    if basis is None:
        basis = np.random.default_rng(0).standard_normal(
            (N_TERMS + 1, n_dimensions + OVERSAMPLING), np.float32
        )
    for _ in range(n_passes):
        basis = _orthonormalize(_compute_gram_product(texts, idf, basis))
    return basis[:, :n_dimensions]


def fit_term_vectors(
    docs: DataFrame, queries: DataFrame, n_dimensions: int = N_DIMENSIONS
) -> np.ndarray:
    """Fit latent term vectors for searching ``docs`` for ``queries``. At least one query must contain a word.

    Document frequencies and the SVD cover all of ``docs``. The queries are upweighted to match the whole corpus, so
    that the latent space also represents their rare words. With more queries than dimensions, the SVD barely captures
    some of them. To compensate, query term vectors are rescaled to a norm equal to their IDF, and other terms are
    scaled in proportion.
    """
    doc_freqs, n_docs, n_words = _compute_corpus_statistics(docs)
    idf = np.append(np.log((n_docs + 2) / (doc_freqs + 1)), 0).astype(np.float32)
    query_freqs, _, n_query_words = _compute_corpus_statistics(queries)
    query_weight = max(1.0, n_words / n_query_words)
    corpus = docs.select(
        "text", F.lit(1.0).alias("weight"), F.xxhash64("doc_id", "text").alias("lot")
    )
    texts = corpus.union(
        queries.select("text", F.lit(query_weight), F.xxhash64("text"))
    )
    initial_basis = _orthonormalize(
        _compute_row_sketch(texts, idf, n_dimensions + OVERSAMPLING)
    )
    vectors = compute_singular_vectors(
        texts.drop("lot"), idf, n_dimensions, N_PASSES - 1, initial_basis
    )
    norms = np.maximum(np.linalg.norm(vectors, axis=1), np.float32(1e-12))
    is_query_term = np.append(query_freqs, 0) > 0
    norms = np.where(
        is_query_term, norms, np.maximum(norms, np.median(norms[is_query_term]))
    )
    return vectors * (idf / norms)[:, None]
