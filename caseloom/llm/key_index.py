"""Exact lookups of hashed words and n-grams in a batch of texts."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from caseloom.llm.words import (
    HASH_INCREMENT,
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
)

_FILTER_BITS = 22
_POSITION_BITS = 36
_MATCH_BATCH_SIZE = 2**16


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every complete sliding window of ``length`` values."""
    hashes = np.zeros(max(len(values) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes += values[offset : offset + len(hashes)]
        hashes *= HASH_INCREMENT
    return hashes


def take_prefixes(rows: RaggedArray, lengths: np.ndarray) -> RaggedArray:
    """Return the first ``lengths[i]`` values of each row ``i``."""
    return RaggedArray(
        rows.values[concat_ranges(rows.offsets[:-1], lengths)],
        lengths_to_offsets(lengths),
    )


def hash_row_ngrams(rows: RaggedArray, length: int) -> RaggedArray:
    """Hash all n-grams of size ``length`` within each row."""
    return take_prefixes(
        RaggedArray(rolling_hashes(rows.values, length), rows.offsets),
        np.maximum(rows.lengths - length + 1, 0),
    )


class KeyIndex:
    """Finds windows of ``window_size`` positions where at least ``min_matches`` match keys of the same query row."""

    def __init__(
        self,
        queries: RaggedArray,
        min_matches: np.ndarray | int = 1,
        window_size: np.ndarray | int = 1,
    ) -> None:
        self._keys, self._key_of = np.unique(queries.values, return_inverse=True)
        self._offsets = queries.offsets
        self._row_of = queries.owners
        self._n_needed, self._reach = (
            np.broadcast_to(value, len(queries.lengths))
            for value in (min_matches, window_size)
        )
        self._may_be_sought = np.zeros(2**_FILTER_BITS, bool)
        self._may_be_sought[_top_bits(self._keys)] = True

    def find(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query row, position of the window's first key), sorted by row and position."""
        positions = np.flatnonzero(self._may_be_sought.take(_top_bits(keys)))
        positions = positions[np.argsort(keys[positions])]
        match_starts, match_ends = (
            np.searchsorted(keys[positions], self._keys, side)[self._key_of]
            for side in ("left", "right")
        )
        counts = match_ends - match_starts
        batch_ids = lengths_to_offsets(counts)[self._offsets[:-1]] // _MATCH_BATCH_SIZE
        batch_starts = self._offsets[np.flatnonzero(np.diff(batch_ids, prepend=-1))]
        for start, end in pairwise([*batch_starts, len(counts)]):
            rows = np.repeat(self._row_of[start:end], counts[start:end])
            # Pack the row into the high bits so matches from different rows never fall in the same window.
            packed_matches = np.sort(
                rows << _POSITION_BITS
                | positions[concat_ranges(match_starts[start:end], counts[start:end])]
            )
            last_matches = np.append(packed_matches, 2**63 - 1).take(
                np.arange(len(packed_matches)) + self._n_needed[rows] - 1, mode="clip"
            )
            in_window = last_matches - packed_matches < self._reach[rows]
            yield rows[in_window], packed_matches[in_window] & (2**_POSITION_BITS - 1)


def _top_bits(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - _FILTER_BITS)).view(np.int64)
