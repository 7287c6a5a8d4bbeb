import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from caseloom.llm import tokenizing
from caseloom.llm.frames import read_table
from caseloom.llm.jobs import packed_documents
from caseloom.llm.packing import (
    OpenWindows,
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import records, rows

TOKENIZER = Tokenizer.from_file(tokenizer_file())
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\t\r",
        "\x1c",
        "\xa0",
        "́",
        "'s",
        "'",
        "ΑΣ",
        "İ",
        "1",
        ".",
        "<|endoftext|>",
    ]
)


def token_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5)).map("".join), min_size=1
    )
)
def test_word_encoder_matches_reference_tokenizer(texts):
    encoder = tokenizing.load_encoder(tokenizer_file())
    encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert isinstance(encoder, tokenizing.WordEncoder)
    assert [encoded.row(i).tolist() for i in range(len(texts))] == [
        token_ids(text)[:-1] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    for text in map(prose, range(5)):
        encoded = tokenizing.load_encoder(tokenizer_file()).encode(pa.array([text]))
        assert encoded.values.tolist() == token_ids(text)[:-1]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    tokenizer_path = tokenizer_file("byte_bpe_50k.json")
    text = "one  two\n three"
    encoded = tokenizing.load_encoder(tokenizer_path).encode(pa.array([text]))
    assert (
        encoded.values.tolist() == Tokenizer.from_file(tokenizer_path).encode(text).ids
    )


@given(st.lists(st.integers(1, 20)))
def test_best_fit_placement_matches_linear_search(lengths):
    windows = OpenWindows(20)
    tokens_by_window = defaultdict(int)
    for length in sorted(lengths, reverse=True):
        best_fit_offset = max(
            (used for used in tokens_by_window.values() if used + length <= 20),
            default=0,
        )
        window_id, offset = windows.place(length)
        assert offset == best_fit_offset == tokens_by_window[window_id]
        tokens_by_window[window_id] += length


def test_rejects_chunk_longer_than_window():
    with pytest.raises(ValueError, match="does not fit"):
        OpenWindows(8).place(9)


def test_packs_sample_documents_losslessly_with_high_utilization(spark, sample_folder):
    tokens_by_doc = {
        doc_id: token_ids(text)
        for doc_id, text in rows(
            read_table(spark, sample_folder, "documents"), "doc_id", "text"
        )
    }
    chunks = records(packed_documents(spark, sample_folder).orderBy("offset"))
    sequence_lengths = defaultdict(int)
    for chunk in chunks:
        expected_ids = tokens_by_doc[chunk["doc_id"]][
            chunk["start"] : chunk["start"] + 4096
        ]
        assert (chunk["length"], chunk["doc_tokens"]) == (
            len(expected_ids),
            len(tokens_by_doc[chunk["doc_id"]]),
        )
        assert chunk["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4").tobytes())
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    expected_starts = [
        (doc_id, start)
        for doc_id in tokens_by_doc
        for start in range(0, len(tokens_by_doc[doc_id]), 4096)
    ]
    assert (
        sorted((chunk["doc_id"], chunk["start"]) for chunk in chunks) == expected_starts
    )
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)


def test_edge_case_rows_round_trip_through_sequences(table):
    chunks = tokenize_and_chunk(
        with_conflicting_columns(table(DOCS_SCHEMA, *EDGE_CASE_ROWS), "ids", "start"),
        tokenizer_file(),
        2,
        window=512,
    )
    packed = pack_chunks(
        with_conflicting_columns(chunks, "group", "offset"),
        window=512,
        pieces_per_group=50,
    )
    assembled = rows(
        assemble_sequences(packed, pad_id=0, window=512), "sequence_id", "ids"
    )
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4") for sequence_id, ids in assembled
    }
    assert {len(ids) for ids in sequences.values()} == {512}
    expected = {doc_id: token_ids(text) for doc_id, text in EDGE_CASE_ROWS}
    placements = rows(packed, "doc_id", "start", "length", "sequence_id", "offset")
    for doc_id, start, length, sequence_id, offset in placements:
        assert (
            sequences[sequence_id][offset : offset + length].tolist()
            == expected[doc_id][start : start + 512]
        )
    assert sum(row[2] for row in placements) == sum(
        len(expected[doc_id]) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert (
        pack_chunks(tokenize_and_chunk(table(DOCS_SCHEMA), tokenizer_file(), 2)).count()
        == 0
    )


def test_tie_breaking_is_independent_of_partitioning(table):
    chunks = table(
        "doc_id long, start long, length long",
        *((doc_id, 0, 1 + doc_id % 7) for doc_id in range(300))
    )
    assert rows(pack_chunks(chunks.coalesce(1), 16, 100)) == rows(
        pack_chunks(chunks.repartition(5), 16, 100)
    )
