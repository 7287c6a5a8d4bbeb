"""Detect documents that contain verbatim or paraphrased benchmark items.

Each document passage is embedded in a latent semantic space and compared with the benchmark passages by cosine
similarity. When two similar passages also share several terms, the surrounding words are aligned with the item.
The match is verified using the longest common subsequence (LCS) and the presence of the item's answer.

Cosine similarity is unreliable for short items and excerpts, which cover only a small part of a passage, so exact
lookups generate additional candidates for the same alignment. Every leak contains a long n-gram from the item, its
answer, or several of its rarest words close together, and all three are indexed.
"""

import warnings
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import (
    ROW_BYTES,
    ColumnIsolator,
    broadcast_if_small,
    map_texts,
    null_to_empty,
)
from caseloom.llm.key_index import (
    KeyIndex,
    take_prefixes,
    rolling_hashes,
    hash_row_ngrams,
)
from caseloom.llm.latent_space import (
    N_DIMENSIONS,
    N_TERMS,
    STRIDE,
    Passages,
    count_shared_terms,
    fit_term_vectors,
    sort_by_idf,
)
from caseloom.llm.words import (
    WORD_PATTERN,
    RaggedArray,
    hash_words,
    lengths_to_offsets,
    extract_word_bytes,
)
from caseloom.operators.joins import left_join
from caseloom.operators.ordering import OrderedRows
from caseloom.sources.workspace import create_literal_df, checkpoint_to_parquet

_HIT_SCHEMA = "doc_id long, text_hash long, item_id long, overlap double, answer_found boolean, cosine double, word long"
_HIT_TYPES = (pa.int64(), pa.float64(), pa.bool_(), pa.float64(), pa.int64())
_COSINE_BATCH_SIZE = 2**20
_PAIR_BATCH_SIZE = 2**11
_NO_COSINE = -np.inf
_PREFIX_BYTES = 48


@dataclass(frozen=True)
class LeakCriteria:
    """Thresholds for classifying a document span as a leak of a benchmark item.

    At least ``min_words`` of the item's words must appear in order within a window 1.5 times the item's length.
    They must also cover ``min_overlap`` of the item (``min_overlap_with_answer`` if the answer is nearby) or include
    ``min_run`` consecutive words. If an item has no answer, its last ``closing_words`` words are used instead.

    A passage is a candidate if its similarity to an item passage is at least ``min_cosine`` and it contains
    ``min_shared_terms`` of that passage's distinct terms, or three quarters of them, whichever is fewer. Matches
    from the exact lookups are candidates regardless of cosine similarity.

    If an item's text has fewer than ``min_words`` words, its answer is appended. A literal match of such a text also
    counts as a leak if it has ``min_letters`` alphanumeric characters on its own or, failing that, with its answer.
    """

    min_cosine: float = 0.45
    min_shared_terms: int = 7
    min_words: int = 8
    min_overlap: float = 0.65
    min_overlap_with_answer: float = 0.45
    min_run: int = 13
    closing_words: int = 5
    min_letters: int = 24


class Hit(NamedTuple):
    """A leak of one item, located near word offset ``word`` in a text.

    ``cosine`` is None for hits found only by exact lookup. Both ``cosine`` and ``word`` are None for literal matches.
    """

    item_id: int | None
    overlap: float
    answer_found: bool
    cosine: float | None
    word: int | None


class Item:
    """A benchmark item preprocessed for alignment with document spans."""

    def __init__(
        self, words: Sequence[int], answer: Sequence[int], criteria: LeakCriteria
    ) -> None:
        self._n_words = len(words)
        self._evidence = criteria
        self._answer = tuple(answer or words[-criteria.closing_words :])
        self._runs = _runs(words, criteria.min_run)
        self._places: dict[int, int] = defaultdict(int)
        for position, word in enumerate(words):
            self._places[word] |= 1 << position
        self.reach = _reach(len(words))
        self.margin = self.reach + len(answer)

    def common_subsequence(self, words: Sequence[int]) -> int:
        """Return the LCS length using a bit-parallel algorithm with one bit per item word (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << self._n_words) - 1
        for word_mask in filter(None, map(self._places.get, words)):
            matches = unmatched & word_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return self._n_words - unmatched.bit_count()

    def leak_in(self, words: Sequence[int]) -> tuple[float, bool] | None:
        """Return ``(overlap, answer_found)`` if ``words`` contains a leak of this item, otherwise None."""
        criteria = self._evidence
        min_common = max(
            criteria.min_words,
            min(criteria.min_run, criteria.min_overlap_with_answer * self._n_words),
        )
        if (upper_bound := self.common_subsequence(words)) < min_common:
            return None
        has_ngram = not self._runs.isdisjoint(_runs(words, criteria.min_run))
        if not has_ngram and upper_bound / self._n_words < min(
            criteria.min_overlap, criteria.min_overlap_with_answer
        ):
            return None
        starts = [
            position for position, word in enumerate(words) if word in self._places
        ][:: 1 + self._n_words // 64]
        n_common = max(
            self.common_subsequence(words[start : start + self.reach])
            for start in starts
        )
        answer_found = self._answer in _runs(words, len(self._answer))
        overlap = n_common / self._n_words
        meets_threshold = overlap >= (
            criteria.min_overlap_with_answer if answer_found else criteria.min_overlap
        )
        if n_common >= criteria.min_words and meets_threshold or has_ngram:
            return overlap, answer_found
        return None


def _runs(words: Sequence[int], length: int) -> set[tuple[int, ...]]:
    return set(zip(*(words[offset:] for offset in range(length))))


def _reach(n_words: np.ndarray | int) -> np.ndarray | int:
    return 3 * n_words // 2


def _get_answer_ngrams(
    words: RaggedArray, answers: RaggedArray, length: int
) -> RaggedArray:
    """Hash each answer's first n-gram, or the item's last if it has no answer. Rows are empty if that is too short."""
    item_ngrams = hash_row_ngrams(words, length)
    answer_ngrams = hash_row_ngrams(answers, length)
    has_answer = answers.lengths > 0
    has_ngram = np.where(has_answer, answer_ngrams.lengths, item_ngrams.lengths) > 0
    positions = np.where(
        has_answer,
        len(item_ngrams.values) + answer_ngrams.offsets[:-1],
        item_ngrams.offsets[1:] - 1,
    )
    return RaggedArray(
        np.concatenate([item_ngrams.values, answer_ngrams.values])[
            positions[has_ngram]
        ],
        lengths_to_offsets(has_ngram),
    )


def _lookups(
    words: RaggedArray,
    answers: RaggedArray,
    term_vectors: np.ndarray,
    criteria: LeakCriteria,
) -> list[tuple[int, KeyIndex]]:
    """Build (n-gram length, index) pairs such that every leak matches at least one index.

    A leak missing at most ``m`` of an item's words contains at least ``k`` of any ``m + k`` of them. This holds for
    any ``k`` and any choice of words, so the rarest words are indexed to minimize unnecessary alignments.
    """
    answer_ngrams = _get_answer_ngrams(words, answers, criteria.closing_words)
    lowest_overlap = min(criteria.min_overlap, criteria.min_overlap_with_answer)
    overlap = np.where(answer_ngrams.lengths > 0, criteria.min_overlap, lowest_overlap)
    n_common = np.maximum(
        (overlap * words.lengths).astype(np.int64), max(criteria.min_words, 1)
    )
    min_matches = np.minimum(n_common, 3 + n_common // 5)
    n_rare = np.where(
        words.lengths >= n_common, words.lengths - n_common + min_matches, 0
    )
    return [
        (criteria.min_run, KeyIndex(hash_row_ngrams(words, criteria.min_run))),
        (criteria.closing_words, KeyIndex(answer_ngrams)),
        (
            1,
            KeyIndex(
                hash_row_ngrams(
                    take_prefixes(sort_by_idf(words, term_vectors), n_rare), 1
                ),
                min_matches,
                _reach(words.lengths),
            ),
        ),
    ]


class _BenchmarkIndex:
    """Passage embeddings and exact lookup indexes for one block of benchmark items."""

    def __init__(
        self, items: pa.RecordBatch, term_vectors: np.ndarray, criteria: LeakCriteria
    ) -> None:
        self._ids = items["item_id"].to_pylist()
        self._words = hash_words(items["text"])
        self._answers = hash_words(items["answer"])
        passages = Passages.of(self._words)
        self._sought = passages.directions(term_vectors).T.copy()
        self._item_of = passages.text
        self._sought_terms = passages.terms.astype(np.int32)
        n_terms = count_shared_terms(self._sought_terms, self._sought_terms)
        self._min_shared = np.minimum(criteria.min_shared_terms, 3 * n_terms // 4)
        self._lookups = _lookups(self._words, self._answers, term_vectors, criteria)
        self._term_vectors = term_vectors
        self._evidence = criteria
        self._prepared: dict[int, Item] = {}

    def _item(self, item_idx: int) -> Item:
        if item_idx not in self._prepared:
            words = self._words.row(item_idx).tolist()
            answer = self._answers.row(item_idx).tolist()
            self._prepared[item_idx] = Item(words, answer, self._evidence)
        return self._prepared[item_idx]

    def _close_pairs(
        self, passages: Passages
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield bounded batches of (document passage, benchmark passage, cosine) for pairs meeting ``min_cosine``."""
        embeddings = passages.directions(self._term_vectors)
        batch_size = max(1, _COSINE_BATCH_SIZE // max(1, len(self._item_of)))
        for batch_start in range(0, len(embeddings), batch_size):
            cosines = embeddings[batch_start : batch_start + batch_size] @ self._sought
            flat_indices = np.flatnonzero(cosines >= self._evidence.min_cosine)
            for start in range(0, len(flat_indices), _PAIR_BATCH_SIZE):
                passage_idx, benchmark_idx = np.divmod(
                    flat_indices[start : start + _PAIR_BATCH_SIZE], cosines.shape[1]
                )
                yield batch_start + passage_idx, benchmark_idx, cosines[
                    passage_idx, benchmark_idx
                ]

    def _candidates(self, words: RaggedArray) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, word offset, cosine) for similar passage pairs that share enough terms."""
        passages = Passages.of(words)
        terms = passages.terms.astype(np.int32)
        for passage_idx, benchmark_idx, cosines in self._close_pairs(passages):
            is_candidate = (
                count_shared_terms(
                    terms[passage_idx], self._sought_terms[benchmark_idx]
                )
                >= self._min_shared[benchmark_idx]
            )
            columns = (
                passages.text[passage_idx],
                self._item_of[benchmark_idx],
                passages.start[passage_idx],
                cosines,
            )
            yield from zip(*(values[is_candidate].tolist() for values in columns))

    def _looked_up(self, words: RaggedArray) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, word offset, ``_NO_COSINE``) for each stride with an exact lookup match."""
        for length, index in self._lookups:
            for item_idx, positions in index.find(rolling_hashes(words.values, length)):
                text_idx = np.searchsorted(words.offsets, positions, "right") - 1
                matches = np.array(
                    [
                        text_idx,
                        item_idx,
                        (positions - words.offsets[text_idx]) // STRIDE * STRIDE,
                    ]
                )
                yield from zip(
                    *matches[:, np.diff(matches, prepend=-1).any(axis=0)].tolist(),
                    repeat(_NO_COSINE),
                )

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, Hit]]:
        """Yield (text index, hit) for each verified leak. Adjacent candidates are merged before verification."""
        words, spans = hash_words(texts), []
        for text_idx, item, start, cosine in sorted(
            chain(self._candidates(words), self._looked_up(words))
        ):
            if spans and spans[-1][:2] == (text_idx, item) and start <= spans[-1][3]:
                _, _, span_start, _, max_cosine = spans.pop()
                spans.append(
                    (
                        text_idx,
                        item,
                        span_start,
                        start + 2 * STRIDE,
                        max(max_cosine, cosine),
                    )
                )
            else:
                spans.append((text_idx, item, start, start + 2 * STRIDE, cosine))
        for text_idx, item_idx, start, end, cosine in spans:
            item = self._item(item_idx)
            if leak := item.leak_in(
                words.row(text_idx)[
                    max(0, start - item.margin) : end + item.margin
                ].tolist()
            ):
                yield text_idx, Hit(
                    self._ids[item_idx],
                    *leak,
                    None if cosine == _NO_COSINE else round(cosine, 3),
                    start,
                )


class _LiteralMatcher:
    """Exact substring matcher for the short items in one benchmark block. Word boundaries are ignored."""

    def __init__(self, items: pa.RecordBatch) -> None:
        items = items.filter(extract_word_bytes(items["literal"]).lengths > 0)
        self._ids = items["item_id"].to_pylist()
        if self._ids:
            self._sought = extract_word_bytes(items["literal"])
            self._answers = extract_word_bytes(items["answer"])
            self._length = min(int(self._sought.lengths.min()), _PREFIX_BYTES)
            self._index = KeyIndex(
                hash_row_ngrams(
                    take_prefixes(self._sought, np.full(len(items), self._length)),
                    self._length,
                )
            )

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, Hit]]:
        """Yield (text index, hit) for the first occurrence of each item in each text."""
        if not self._ids:
            return
        word_bytes = extract_word_bytes(texts)
        for item_indices, positions in self._index.find(
            rolling_hashes(word_bytes.values, self._length)
        ):
            text_indices = np.searchsorted(word_bytes.offsets, positions, "right") - 1
            for text_idx, item_idx in np.unique(
                [text_indices, item_indices], axis=1
            ).T.tolist():
                text_bytes = word_bytes.row(text_idx).tobytes()
                pattern = self._sought.row(item_idx).tobytes()
                if (position := text_bytes.find(pattern)) >= 0:
                    answer = self._answers.row(item_idx).tobytes()
                    margin = _reach(len(pattern)) + len(answer)
                    context = text_bytes[
                        max(0, position - margin) : position + len(pattern) + margin
                    ]
                    yield text_idx, Hit(
                        self._ids[item_idx], 1.0, answer in context, None, None
                    )


def _prepare_benchmark_items(benchmark: DataFrame, criteria: LeakCriteria) -> DataFrame:
    """Deduplicate items and derive ``text`` for alignment and ``literal`` for matching, each empty if too short."""

    def has_min_words(text: Column) -> Column:
        return F.regexp_count(text, F.lit(WORD_PATTERN)) >= max(criteria.min_words, 1)

    def has_min_letters(text: Column) -> Column:
        return (
            F.length(
                F.array_join(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), "")
            )
            >= criteria.min_letters
        )

    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", null_to_empty(answer).alias("answer")
    ).distinct()
    text = null_to_empty("text")
    full_text = F.concat_ws(" ", "text", "answer")
    alignment_text = F.when(has_min_words(text), text).when(
        has_min_words(full_text), full_text
    )
    literal = (
        F.when(has_min_words(text), "")
        .when(has_min_letters(text), text)
        .when(has_min_letters(full_text), full_text)
    )
    return items.select(
        "item_id",
        null_to_empty(alignment_text).alias("text"),
        "answer",
        null_to_empty(literal).alias("literal"),
    )


def _iter_benchmark_blocks(
    items: DataFrame, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Collect the benchmark to the driver in blocks small enough to broadcast."""
    size = F.octet_length(F.concat("text", "answer", "literal")) + F.lit(ROW_BYTES // 8)
    offsets_df = OrderedRows.of(items, ["number"]).with_running_sum("end", size).rows
    blocks_df = checkpoint_to_parquet(
        offsets_df.withColumn("block", F.floor((F.col("end") - size) / block_bytes))
    )
    for block in range(blocks_df.agg(F.max("block")).first()[0] + 1):
        yield from blocks_df.filter(
            F.col("block") == block
        ).toArrow().combine_chunks().to_batches()


def _search_block(
    texts: DataFrame,
    items: pa.RecordBatch,
    term_vectors: np.ndarray,
    criteria: LeakCriteria,
) -> DataFrame:
    """Search all texts for one block of benchmark items and checkpoint the hits."""
    broadcast = texts.sparkSession.sparkContext.broadcast((items, term_vectors))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _BenchmarkIndex(*broadcast.value, criteria)
        literal_matcher = _LiteralMatcher(broadcast.value[0])
        for batch in batches:
            if matches := [
                *index.hits(batch["text"]),
                *literal_matcher.hits(batch["text"]),
            ]:
                row_indices, hits = zip(*matches)
                keys = batch.drop_columns("text").take(list(row_indices))
                yield pa.record_batch(
                    [*keys.columns, *map(pa.array, zip(*hits), _HIT_TYPES)],
                    [*keys.schema.names, *Hit._fields],
                )

    hits = checkpoint_to_parquet(map_texts(texts, search_partition, _HIT_SCHEMA))
    broadcast.destroy()
    return hits


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: LeakCriteria = LeakCriteria(),
    n_dimensions: int = N_DIMENSIONS,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return one row per leak, with ``doc_id``, ``text_hash`` and the fields of :class:`Hit`.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. It is broadcast in blocks of ``block_bytes``;
    the documents are scanned once per block and never shuffled. Matching ignores case and punctuation.
    Items too short to distinguish from ordinary text, even with their answers, are skipped and counted in a warning.
    """
    items = checkpoint_to_parquet(
        _prepare_benchmark_items(benchmark, criteria).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    is_alignable = F.col("text") != ""
    is_searchable = F.concat("text", "literal") != ""
    n_items, n_searchable, n_alignable = items.agg(
        F.count("*"), F.count_if(is_searchable), F.count_if(is_alignable)
    ).first()
    if n_skipped := n_items - n_searchable:
        warnings.warn(
            f"Skipped {n_skipped} of {n_items} benchmark items as too short to search for.",
            stacklevel=2,
        )
    if not n_searchable:
        return create_literal_df(docs.sparkSession, [], _HIT_SCHEMA)
    if n_alignable:
        term_vectors = fit_term_vectors(docs, items.filter(is_alignable), n_dimensions)
    else:
        term_vectors = np.zeros((N_TERMS + 1, 1), np.float32)
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    hits = [
        _search_block(texts, block, term_vectors, criteria)
        for block in _iter_benchmark_blocks(items.filter(is_searchable), block_bytes)
    ]
    return reduce(DataFrame.union, hits)


def flag_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the ``item_id``, ``overlap`` and ``answer_found`` of the worst leak.

    ``leaks`` is the output of :func:`find_leaks`. Ties for the worst leak are broken by highest item ID.

    All rows are preserved, including duplicates and null IDs. Null and empty texts are never flagged. Items that are
    null or too short to distinguish from ordinary text never match, so a benchmark of only such items flags nothing.
    """
    worst_leak = F.max(F.struct("overlap", "answer_found", "item_id"))
    join_keys = ["doc_id", "text_hash"]
    leak_summary = leaks.groupBy(*join_keys).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        worst_leak.alias("worst"),
    )
    isolator = ColumnIsolator(docs)
    keyed_df = isolator.hide(
        doc_id=F.col("doc_id").cast("long"), text_hash=F.xxhash64("text")
    )
    joined_df = left_join(
        keyed_df,
        broadcast_if_small(leak_summary.select(*join_keys, "n_items", "worst.*")),
        join_keys,
    )
    flagged_df = joined_df.withColumns(
        {
            "contaminated": F.col("n_items").isNotNull(),
            "n_items": F.zeroifnull("n_items"),
        }
    )
    return isolator.restore(
        flagged_df, "contaminated", "n_items", "item_id", "overlap", "answer_found"
    )
