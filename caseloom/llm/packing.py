"""Pack tokenized documents into training sequences with best-fit decreasing bin packing.

A document is split only if it exceeds the context window, into full-length chunks and one remainder (Ding et al.,
"Fewer truncations improve language modeling", 2024). Chunks are hash-partitioned into groups of a fixed target size.
Each group is a representative sample of chunk lengths and is packed independently, wasting about one window per group.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from caseloom.llm.frames import ColumnIsolator, map_texts, ship_library
from caseloom.llm.tokenizing import load_encoder
from caseloom.llm.words import lengths_to_offsets, lengths_to_row_indices, concat_ranges
from caseloom.sources.workspace import checkpoint_to_parquet

CONTEXT_LENGTH = 4096
CHUNKS_PER_GROUP = 50_000

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_TEXT_BATCH_BYTES = 2**21


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, eos_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into chunks of ``window`` tokens and a remainder.

    Each chunk has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian uint32 token IDs). A null or empty text produces only the EOS token. Duplicate rows
    and rows with a null ID are treated as ordinary documents; other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = load_encoder(tokenizer_file).encode(batch["text"])
            ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
                "<u4", copy=False
            )
            doc_tokens = tokens.lengths + 1
            n_chunks = -(-doc_tokens // window)
            doc_indices = lengths_to_row_indices(n_chunks)
            starts = window * concat_ranges(0, n_chunks)
            lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
            byte_offsets = (ids.itemsize * lengths_to_offsets(lengths)).astype(np.int32)
            binary_ids = pa.Array.from_buffers(
                pa.binary(),
                len(doc_indices),
                [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
            )
            columns = {
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_tokens[doc_indices],
                "ids": binary_ids,
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"].take(doc_indices), **columns}
            )

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"),
        chunk_batches,
        _CHUNK_SCHEMA,
        _TEXT_BATCH_BYTES,
    )


class OpenWindows:
    """Partially filled windows, indexed by remaining capacity in a segment tree.

    Leaf ``c`` stores ``c`` while some window has exactly that capacity left, and each internal node stores the
    maximum of its subtree. Finding the best-fit window for a chunk therefore takes O(log window) time.
    """

    def __init__(self, window: int) -> None:
        self._window = window
        self._n_opened = 0
        self._n_leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._n_leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]

    def place(self, length: int) -> tuple[int, int]:
        """Place a chunk in the best-fit window, opening a new one if none fits. Return (window ID, offset)."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"A piece of {length} tokens does not fit a window of {self._window}."
            )
        if self._most_room[1] >= length:
            capacity = self._least_room_for(length)
            window_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity, window_id = self._window, self._n_opened
            self._n_opened += 1
        if capacity > length:
            self._with_room[capacity - length].append(window_id)
            self._refresh(capacity - length)
        return window_id, self._window - capacity

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._n_leaves:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._n_leaves

    def _refresh(self, capacity: int) -> None:
        node = self._n_leaves + capacity
        value = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != value:
            self._most_room[node] = value
            node, value = node // 2, max(value, self._most_room[node ^ 1])


def _place_chunks(
    batches: Iterator[pa.RecordBatch], window: int, n_groups: int
) -> Iterator[pa.RecordBatch]:
    """Assign chunks to sequences. The input must be sorted by group, then by descending length."""
    current_group, windows = None, None
    for batch in batches:
        placements = np.empty((2, len(batch)), np.int64)
        for row, (group, length) in enumerate(
            zip(batch["group"].to_pylist(), batch["length"].to_pylist())
        ):
            if group != current_group:
                current_group = group
                windows = OpenWindows(window)
            window_id, offset = windows.place(length)
            placements[:, row] = window_id * n_groups + group, offset
        yield batch.append_column("sequence_id", pa.array(placements[0])).append_column(
            "offset", pa.array(placements[1])
        )


def pack_chunks(
    chunks: DataFrame,
    window: int = CONTEXT_LENGTH,
    pieces_per_group: int = CHUNKS_PER_GROUP,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``. Chunks in a sequence are contiguous from offset 0.

    Chunks of equal length are placed in ``doc_id`` and ``start`` order, so the result does not depend on input
    partitioning unless IDs are null. Sequence IDs may have gaps. Empty input returns no rows. All other columns
    are carried through the shuffle; drop ``ids`` first if only the layout is needed.
    """
    checkpointed = checkpoint_to_parquet(chunks)
    n_groups = max(1, math.ceil(checkpointed.count() / pieces_per_group))
    isolator = ColumnIsolator(checkpointed)
    doc_key = F.coalesce(
        "doc_id", F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    group = F.pmod(F.xxhash64(doc_key, "start"), F.lit(n_groups))
    keyed = isolator.hide(group=group, length="length", doc="doc_id", at="start")
    sorted_chunks = (
        keyed.repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "doc", "at")
        .drop("doc", "at")
    )
    schema = StructType(
        [*sorted_chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    ship_library(chunks.sparkSession)
    packed = sorted_chunks.mapInArrow(
        partial(_place_chunks, window=window, n_groups=n_groups), schema
    )
    return isolator.restore(packed, "sequence_id", "offset")


def assemble_sequences(
    packed: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Concatenate packed chunks into sequences: ``sequence_id``, ``n_tokens``, ``offsets`` and padded ``ids``.

    ``offsets`` holds the start position of each chunk, which is needed to build attention masks.
    """
    chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), chunks.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk))
    padded = F.rpad(ids, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )
