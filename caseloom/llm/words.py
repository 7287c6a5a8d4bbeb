"""Tokenize batches of text into word hashes stored in flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two finalizer multipliers.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

# Regex for a word as tokenized by :func:`hash_words`, for counting words in SQL.
WORD_PATTERN = r"[\u4000-\u9FFF]|[\p{L}\p{M}\p{Nd}&&[^\x80-\xBF\u4000-\u9FFF]]+"

_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_PREFIX_BYTE_MASKS = np.array(
    [2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)


class RaggedArray(NamedTuple):
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return lengths_to_row_indices(self.lengths)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Repeat each row index once per element in that row."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` over all rows."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_words(texts: pa.Array, keep_punctuation: bool = False) -> RaggedArray:
    """Return the 64-bit hashes of each text's lowercased words.

    Words are runs of letters and digits, and each Chinese or Japanese ideograph is a separate word. With
    ``keep_punctuation``, words are runs of any characters above U+0020.
    """
    data, text_offsets = _encode_lowercase(texts)
    in_word = data > 0x20 if keep_punctuation else _alphanumeric_mask(data)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    if not keep_punctuation:
        split_points = np.repeat(_find_ideograph_boundaries(data, in_word), 2)
        boundaries = np.insert(
            boundaries, np.searchsorted(boundaries, split_points), split_points
        )
    starts = boundaries[::2].copy()
    return RaggedArray(
        _hash_byte_ranges(data, starts, boundaries[1::2] - starts),
        np.searchsorted(starts, text_offsets),
    )


def extract_word_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text's lowercased words, concatenated without separators."""
    data, text_offsets = _encode_lowercase(texts)
    positions = np.flatnonzero(_alphanumeric_mask(data))
    return RaggedArray(data[positions], np.searchsorted(positions, text_offsets))


def _encode_lowercase(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of lowercased, space-terminated texts ending in eight padding bytes, and the text offsets."""
    lowercased = pc.utf8_lower(texts.cast(pa.large_string()))
    terminated = pc.binary_join_element_wise(
        lowercased, *(pa.scalar(text, pa.large_string()) for text in ("", " "))
    )
    text_offsets = np.frombuffer(terminated.buffers()[1], np.int64, len(terminated) + 1)
    data = np.zeros(text_offsets[-1] + 8, np.uint8)
    data[:-8] = np.frombuffer(
        terminated.buffers()[2] or b"", np.uint8, text_offsets[-1]
    )
    return data, text_offsets


def _alphanumeric_mask(data: np.ndarray) -> np.ndarray:
    """Flag word bytes. All non-ASCII characters count except U+0080-U+00BF, U+2000-U+203F and U+3000-U+303F."""
    in_word = _IS_WORD_BYTE.take(data)
    two_bytes = np.flatnonzero(data == 0xC2)
    three_bytes = np.flatnonzero(data | 1 == 0xE3)
    three_bytes = three_bytes[data[three_bytes + 1] == 0x80]
    in_word[
        np.concatenate(
            [two_bytes, two_bytes + 1, three_bytes, three_bytes + 1, three_bytes + 2]
        )
    ] = False
    return in_word


def _find_ideograph_boundaries(data: np.ndarray, in_word: np.ndarray) -> np.ndarray:
    """Return the byte offsets within alphanumeric runs where a character in U+4000-U+9FFF starts or ends."""
    starts = np.flatnonzero((data >= 0xE4) & (data <= 0xE9))
    boundaries = np.union1d(starts, starts + 3)
    return boundaries[in_word[boundaries - 1] & in_word[boundaries]]


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in eight-byte chunks. ``data`` must end with eight padding bytes."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = mix64(uint64_view[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)])

    long_ranges = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_ranges] - 1) // 8
    range_idx = np.repeat(long_ranges, n_extra_chunks)
    offsets = 8 * concat_ranges(1, n_extra_chunks)
    chunks = (
        uint64_view[starts[range_idx] + offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
    )
    np.add.at(
        hashes, range_idx, mix64(chunks + HASH_INCREMENT * offsets.astype(np.uint64))
    )
    return hashes
