"""Weighted shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity",
2020. When no shingle is repeated, the similarity equals the standard Jaccard similarity of the shingle sets.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from caseloom.llm.words import (
    HASH_INCREMENT,
    RaggedArray,
    hash_words,
    mix64,
    lengths_to_row_indices,
    concat_ranges,
)

# Width of a shingle hash. The remaining high bits hold the text's index within the batch.
_HASH_BITS = np.uint64(48)
_MAX_TEXTS = 2**16
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


class ShingleBags(NamedTuple):
    """Each text's distinct shingles in ascending order, and their weights, which sum to 1 per text."""

    shingles: RaggedArray
    weights: RaggedArray


def build_weighted_shingles(texts: pa.Array, n_words: int) -> ShingleBags:
    """Hash each window of ``n_words`` lowercased words. Shorter texts, even empty ones, yield one shingle.

    A shingle that occurs ``n`` times has weight ``1 + ln n``, so repeated filler cannot dominate the content.
    """
    if len(texts) > _MAX_TEXTS:
        raise ValueError(f"At most {_MAX_TEXTS} texts can be shingled at once.")
    words = hash_words(texts, keep_punctuation=True)
    starts = words.offsets[:-1] + n_words * np.arange(len(texts))
    padded = np.zeros(len(words.values) + n_words * (len(texts) + 1), np.uint64)
    padded[concat_ranges(starts, words.lengths)] = words.values
    rolling_hashes = np.zeros(len(padded) - n_words, np.uint64)
    for position in range(n_words):
        rolling_hashes *= HASH_INCREMENT
        rolling_hashes += padded[position : position + len(rolling_hashes)]

    n_shingles = np.maximum(words.lengths - n_words + 1, 1)
    hashes = mix64(rolling_hashes[concat_ranges(starts, n_shingles)]) >> (
        np.uint64(64) - _HASH_BITS
    )
    keys, counts = np.unique(
        lengths_to_row_indices(n_shingles).astype(np.uint64) << _HASH_BITS | hashes,
        return_counts=True,
    )
    row_indices = (keys >> _HASH_BITS).astype(np.int64)
    offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    weights = 1 + np.log(counts)
    weights /= np.bincount(row_indices, weights)[row_indices]
    return ShingleBags(
        RaggedArray(keys & ((np.uint64(1) << _HASH_BITS) - np.uint64(1)), offsets),
        RaggedArray(weights, offsets),
    )


def compute_signatures(bags: ShingleBags, n_registers: int) -> np.ndarray:
    """Compute one signature per text. Two texts match in each register with probability equal to their similarity.

    Each shingle drives a Poisson process, seeded by its hash and with its weight as the rate. Each arrival is
    assigned to a random register, which keeps the earliest shingle. A shingle stops once its arrival time exceeds
    those in all registers of its text; in a long text, most stop after one arrival.
    """
    # Registers pack the arrival time (high 32 bits) and the shingle (low 32 bits); positive floats sort like integers.
    registers = np.full(
        (len(bags.shingles.lengths), n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    shingles, row_indices, inv_weights = (
        bags.shingles.values,
        bags.shingles.owners,
        (1 / bags.weights.values).astype("f4"),
    )
    last_arrivals = np.zeros(len(shingles), "f4")
    n_drawn = 0
    while len(shingles):
        draw_indices = np.arange(
            n_drawn, n_drawn := n_drawn + 1 + n_drawn // 2, dtype=np.uint64
        )
        draws = mix64(
            shingles + HASH_INCREMENT * (draw_indices[:, None] + np.uint64(1))
        )
        intervals = np.abs(
            np.log(
                ((draws >> _HALF_BITS).view(np.int64).astype("f4") + np.float32(0.5))
                * np.float32(2**-32)
            )
        )
        intervals[0] += last_arrivals
        arrivals = np.cumsum(intervals, axis=0)
        candidates = (arrivals * inv_weights).view(np.uint32).astype(
            np.uint64
        ) << _HALF_BITS | shingles & _LOW_HALF_MASK
        register_indices = (
            (draws & _LOW_HALF_MASK) * np.uint64(n_registers) >> _HALF_BITS
        ).view(np.int64) + row_indices * n_registers
        np.minimum.at(
            registers.reshape(-1), register_indices.reshape(-1), candidates.reshape(-1)
        )
        active = np.flatnonzero(candidates[-1] < registers.max(axis=1)[row_indices])
        shingles, row_indices, inv_weights, last_arrivals = (
            values[active]
            for values in (shingles, row_indices, inv_weights, arrivals[-1])
        )
    return registers & _LOW_HALF_MASK


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band to one key, including the register positions to distinguish the bands."""
    register_hashes = mix64(
        signatures | np.arange(signatures.shape[1], dtype=np.uint64) << _HALF_BITS
    )
    return (
        register_hashes.reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )


def probability_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Compute the exact probability Jaccard similarity of two texts from their weights on shared shingles."""
    order = np.argsort(left / right)
    left, right = left[order], right[order]
    left_suffix_mass = 1 - (np.cumsum(left) - left)
    right_prefix_mass = 1 - right.sum() + np.cumsum(right) - right
    return float(np.sum(1 / (left_suffix_mass / left + right_prefix_mass / right)))
