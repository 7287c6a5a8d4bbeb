"""Detect each file's licence from its own notice, falling back to the nearest licence file up the directory tree.

Notices are matched by cosine similarity between sparse TF-IDF vectors of unigrams and bigrams. A notice may appear
anywhere in a text. For each run of consecutive sentences whose words are mostly in the template vocabulary,
passages ranging from one sentence to the whole run are compared with the templates.
"""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import map_texts
from caseloom.llm.license_templates import TEMPLATES
from caseloom.llm.words import (
    HASH_INCREMENT,
    RaggedArray,
    hash_words,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
)
from caseloom.operators.joins import inner_join, left_join
from caseloom.sources.workspace import checkpoint_to_parquet

MIN_SIMILARITY = 0.75
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][\w-]+)?(?:\.(?:txt|md|rst|lesser|lib))?\z"
_PASSAGE_BATCH_SIZE = 2**12


def _count_terms(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Count unigrams and bigrams per passage, as a sparse COO matrix: (passage, term, sublinear term frequency)."""
    bigram_starts = concat_ranges(starts, lengths - 1)
    terms = np.concatenate(
        [
            words[concat_ranges(starts, lengths)],
            mix64(words[bigram_starts] * HASH_INCREMENT + words[bigram_starts + 1]),
        ]
    )
    passage_ids = np.concatenate(
        [lengths_to_row_indices(lengths), lengths_to_row_indices(lengths - 1)]
    )
    vocabulary, term_ids = np.unique(terms, return_inverse=True)
    cells, counts = np.unique(term_ids * len(starts) + passage_ids, return_counts=True)
    return cells % len(starts), vocabulary[cells // len(starts)], 1 + np.log(counts)


class TemplateIndex:
    """Inverted index of L2-normalised TF-IDF template vectors. IDF is based on how many licences use a term."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        words = hash_words(pa.array([text for _, text in templates], pa.string()))
        if not len(templates) or not words.lengths.all():
            raise ValueError("Templates with at least one word are needed.")
        self._licenses = np.array([license_ for license_, _ in templates])
        self._n_words = words.lengths
        template_ids, terms, term_freqs = _count_terms(
            words.values, words.offsets[:-1], words.lengths
        )
        self._terms, term_ids, n_templates = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        names, license_indices = np.unique(self._licenses, return_inverse=True)
        licenses_per_term = np.bincount(
            np.unique(term_ids * len(names) + license_indices[template_ids])
            // len(names)
        )
        self._idf = np.log1p(len(names) / licenses_per_term)
        self._unknown_idf = np.log1p(len(names) / 2)
        weights = term_freqs * self._idf[term_ids]
        self._postings = RaggedArray(template_ids, lengths_to_offsets(n_templates))
        self._weights = (
            weights / np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        )

    def _look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        term_ids = np.minimum(np.searchsorted(self._terms, terms), len(self._terms) - 1)
        return term_ids, self._terms[term_ids] == terms

    def cosines(
        self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the cosine similarities between passages of hashed words (rows) and templates (columns)."""
        passage_ids, terms, term_freqs = _count_terms(words, starts, lengths)
        term_ids, is_known = self._look_up(terms)
        weights = term_freqs * np.where(
            is_known, self._idf[term_ids], self._unknown_idf
        )
        weights /= np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids]
        n_hits = self._postings.lengths[term_ids] * is_known
        hits = concat_ranges(self._postings.offsets[term_ids], n_hits)
        cells = (
            np.repeat(passage_ids, n_hits) * len(self._licenses)
            + self._postings.values[hits]
        )
        products = np.repeat(weights, n_hits) * self._weights[hits]
        return np.bincount(cells, products, len(starts) * len(self._licenses)).reshape(
            len(starts), -1
        )

    def _passages(
        self, sentences: RaggedArray, text_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (text index, word offset, length) arrays for overlapping passages of 1, 2, 3, 4, 6, 8... sentences."""
        non_empty = np.flatnonzero(sentences.lengths)
        text_ids = text_ids[non_empty]
        bounds = np.append(sentences.offsets[non_empty], len(sentences.values))
        n_known = np.diff(
            lengths_to_offsets(self._look_up(sentences.values)[1])[bounds]
        )
        candidates = np.flatnonzero(2 * n_known >= np.diff(bounds))
        breaks = np.flatnonzero(
            np.diff(candidates + text_ids[candidates], prepend=-2) > 1
        )
        run_starts = candidates[breaks]
        run_lengths = np.diff(breaks, append=len(candidates))

        for size in (round(2 ** (step / 2)) for step in count(1)):
            stride = max(1, size // 4)
            n_passages = 1 + -(-np.maximum(run_lengths - size, 0) // stride)
            starts = np.repeat(run_starts, n_passages) + stride * concat_ranges(
                0, n_passages
            )
            ends = np.minimum(
                starts + size, np.repeat(run_starts + run_lengths, n_passages)
            )
            passages = np.stack(
                [text_ids[starts], bounds[starts], bounds[ends] - bounds[starts]]
            )
            passages = passages[:, passages[2] >= self._n_words.min()]
            for batch_start in range(0, passages.shape[1], _PASSAGE_BATCH_SIZE):
                yield tuple(
                    passages[:, batch_start : batch_start + _PASSAGE_BATCH_SIZE]
                )
            run_starts = run_starts[run_lengths > size]
            run_lengths = run_lengths[run_lengths > size]
            if not len(run_starts) or size > self._n_words.max():
                return

    def best_matches(
        self, texts: pa.Array, min_similarity: float
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's licence and similarity, or nulls. Matches rank by length times squared similarity."""
        split = pc.split_pattern(pc.replace_substring(texts, ". ", "\n"), "\n")
        sentences = hash_words(split.flatten())
        best = [(0.0, None, None)] * len(texts)
        for text_ids, starts, lengths in self._passages(
            sentences, split.value_parent_indices().to_numpy()
        ):
            cosines = self.cosines(sentences.values, starts, lengths).round(9)
            for passage_id in np.flatnonzero(cosines.max(axis=1) >= min_similarity):
                template_id = cosines[passage_id].argmax()
                similarity = float(cosines[passage_id, template_id])
                score = similarity**2 * min(
                    lengths[passage_id], self._n_words[template_id]
                )
                best[text_ids[passage_id]] = max(
                    best[text_ids[passage_id]],
                    (score, str(self._licenses[template_id]), similarity),
                )
        _, licenses, similarities = zip(*best)
        return pa.array(licenses, pa.string()), pa.array(similarities, pa.float64())


def scan_notices(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Scan each full ``text`` for a licence notice and return ``doc_id``, ``path``, ``license`` and ``similarity``."""
    index = TemplateIndex(templates)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            licenses, similarities = index.best_matches(batch["text"], min_similarity)
            with_license = batch.drop_columns("text").append_column("license", licenses)
            yield with_license.append_column("similarity", similarities)

    texts = files.select(F.col("doc_id").cast("long"), "path", "text")
    return map_texts(
        texts,
        scan_batches,
        "doc_id long, path string, license string, similarity double",
    )


def _split_parent_path(path: Column) -> Column:
    """Split a file's parent directory into an array of path segments, dropping empty and '.' segments."""
    segments = F.split(path, "/")
    return F.filter(
        F.slice(segments, 1, F.size(segments) - 1),
        lambda segment: ~segment.isin("", "."),
    )


def inherit_licenses(scanned: DataFrame) -> DataFrame:
    """Fill in the licence of each scanned file without a notice from the nearest licence file up the directory tree.

    Only distinct folders are joined with their ancestors. Before any join, each folder is reduced to one licence:
    that of its best-matching licence file.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    files = scanned.withColumns(
        {
            "license": F.coalesce("license", F.when(is_license_file, UNRECOGNISED)),
            "folder": F.array_join(_split_parent_path(F.col("path")), "/"),
        }
    )
    own_license = F.struct("similarity", "license", F.col("path").alias("license_path"))
    folder_licenses = (
        files.filter(is_license_file)
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max(own_license).alias("above"))
    )

    segments = F.array_remove(F.split("folder", "/"), "")
    folders = (
        files.filter("license IS NULL AND folder IS NOT NULL")
        .select("folder")
        .distinct()
    )
    depths = folders.withColumn(
        "depth", F.explode(F.sequence(F.lit(0), F.size(segments)))
    )
    ancestors = depths.withColumn(
        "ancestor", F.array_join(F.slice(segments, 1, F.col("depth")), "/")
    )
    ancestor_licenses = inner_join(ancestors, folder_licenses, "ancestor")
    nearest_licenses = ancestor_licenses.groupBy("folder").agg(
        F.max_by("above", "depth").alias("above")
    )

    has_own_license = F.col("license").isNotNull()
    origin = (
        F.when(is_license_file, "license_file")
        .when(has_own_license, "notice")
        .when(F.isnotnull("above"), "inherited")
    )
    resolved_license = F.when(has_own_license, own_license).otherwise(F.col("above"))
    return left_join(files, nearest_licenses, "folder", match_nulls=False).select(
        "doc_id",
        "path",
        *(
            resolved_license[name].alias(name)
            for name in ("license", "similarity", "license_path")
        ),
        origin.alias("origin"),
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per (``doc_id``, ``path``, ``text``) input row, with its licence and the licence's origin.

    ``origin`` is 'notice', 'license_file' or 'inherited'; ``license_path`` and ``similarity`` are the matched file
    and its score. All four are null if no licence applies. A licence file that matches no template gets
    ``NOASSERTION``, so that files under its directory do not inherit from a higher ancestor. Ties go to the last
    identifier in alphabetical order.

    Null and empty texts have no notice, and files without a path inherit nothing. Duplicate rows are preserved,
    other columns are ignored, and empty input returns no rows. The ``text`` column is never shuffled.
    """
    return inherit_licenses(
        checkpoint_to_parquet(scan_notices(files, templates, min_similarity))
    )
