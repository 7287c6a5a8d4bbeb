"""Tokenize batches of texts in Python workers, using a tokenizer file from the ``tokenizers`` library."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from caseloom.llm.words import RaggedArray, lengths_to_offsets

# Size limit for each worker's word-to-token cache. Lookups temporarily use several
# times as much memory.
MAX_REMEMBERED_BYTES = 12 * 2**20

_WORDS_PER_CALL = 256
_SEPARATOR = "\n"
_PROBE_TEXT = " It's one,  two\t3 4\r\n\n(five) . é \x0b\x0cend "


class TextEncoder:
    """Encoder that passes whole texts to the tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def ids(self, text: str) -> np.ndarray:
        """Return the token IDs of a single text, without adding special tokens."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.uint32)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of one or more texts."""
        rows = [self.ids(text) for text in texts.to_pylist()]
        return RaggedArray(
            np.concatenate(rows),
            lengths_to_offsets(np.array([len(row) for row in rows])),
        )


class WordEncoder(TextEncoder):
    """Encoder that tokenizes only uncached words, producing the same IDs several times faster.

    Requires a tokenizer that discards whitespace and encodes each whitespace-delimited word independently.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        tokenizer.add_special_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator_id = tokenizer.token_to_id(_SEPARATOR)
        self._words = pa.array([], pa.large_string())
        self._tokens = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token IDs of one or more texts."""
        self._make_room()
        words = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, words.flatten()]
        ).dictionary_encode()
        new_tokens = self._tokens_of(dict_encoded.dictionary[n_cached:])
        self._words, self._tokens = dict_encoded.dictionary, pa.concat_arrays(
            [self._tokens, new_tokens]
        )
        tokens = self._tokens.take(dict_encoded.indices[n_cached:])
        return RaggedArray(
            tokens.values.to_numpy(),
            tokens.offsets.to_numpy()[words.offsets.to_numpy()].astype(np.int64),
        )

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        batches = (
            word_list[start : start + _WORDS_PER_CALL]
            for start in range(0, len(word_list) + 1, _WORDS_PER_CALL)
        )
        ids = np.concatenate(
            [self.ids(_SEPARATOR.join([*batch, ""])) for batch in batches]
        )
        is_separator = ids == self._separator_id
        lengths = np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        return pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), ids[~is_separator]
        )

    def _make_room(self) -> None:
        """Evict the newest entries until the cache fits its limit, since frequent words tend to be cached early."""
        while self._words.nbytes + self._tokens.nbytes > MAX_REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._tokens = (
                self._words[:n_retained],
                self._tokens[:n_retained],
            )


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> TextEncoder:
    """Load a tokenizer once per worker. The file must exist at the same path on every executor."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = TextEncoder(tokenizer)
    per_word_ids = np.concatenate(
        [text_encoder.ids(word) for word in _PROBE_TEXT.split()]
    )
    return (
        WordEncoder(tokenizer)
        if np.array_equal(text_encoder.ids(_PROBE_TEXT), per_word_ids)
        else text_encoder
    )
