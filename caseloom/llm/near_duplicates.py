"""Near-duplicate clustering with ProbMinHash: signatures, LSH banding, exact verification and connected components.

Two texts are connected if they share a band and their exact similarity meets the threshold. Candidate pairs are
never materialised, since a cluster of near duplicates can be huge. Instead the candidate texts are partitioned into
tiles of bounded size, and each tile returns only the edges needed to connect its similar texts.

1. Exact duplicates are collapsed.
2. Texts are sorted by the lowest node ID in any of their buckets and split into overlapping tiles. This takes
   linear time and resolves nearly every cluster, however large.
3. Buckets that still contain several components get a tile for each pair of their blocks, except for pairs
   entirely within the bucket's largest component. No edge is missed and bucket sizes are not capped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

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
from caseloom.llm.probminhash import (
    ShingleBags,
    compute_band_keys,
    probability_jaccard,
    compute_signatures,
    build_weighted_shingles,
)
from caseloom.llm.words import RaggedArray, lengths_to_offsets, concat_ranges
from caseloom.operators.graphs import connected_components, relabel
from caseloom.operators.joins import anti_join, inner_join, left_join
from caseloom.operators.ordering import OrderedRows
from caseloom.sources.workspace import checkpoint_to_parquet

_EPSILON = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. By default a pair at the threshold shares a band with probability 0.9998."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 36
    band_registers: int = 7
    block_bytes: int = 2**21


def _text_digest() -> Column:
    return F.unhex(F.md5(null_to_empty("text")))


def _with_signatures(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Assign each row a unique ``node`` ID and compute its text's ``digest``, ``size`` and LSH ``bands``."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = build_weighted_shingles(batch["text"], config.shingle_words)
            keys = compute_band_keys(
                compute_signatures(bags, config.n_bands * config.band_registers),
                config.n_bands,
            )
            bands = pa.FixedSizeListArray.from_arrays(keys.reshape(-1), config.n_bands)
            yield batch.drop_columns("text").append_column(
                "bands", bands.cast(pa.list_(pa.int64()))
            )

    size = F.octet_length(null_to_empty("text")).cast("long") + ROW_BYTES
    texts = docs.select(
        F.col("doc_id").cast("long"),
        _text_digest().alias("digest"),
        size.alias("size"),
        "text",
    )
    signatures = map_texts(
        texts, compute_bands, "doc_id long, digest binary, size long, bands array<long>"
    )
    return checkpoint_to_parquet(
        signatures.withColumn("node", F.monotonically_increasing_id())
    )


class _TileIndex:
    """Similarity search index over the texts of one tile.

    If shared shingles account for fractions ``a`` and ``b`` of two texts' weights, their similarity is at most
    ``1 / (1/a + 1/b - 1)``. This upper bound prunes most pairs cheaply: first using the weight each text shares with
    any other text in the tile, then using the weight the two share with each other.
    """

    def __init__(self, bags: ShingleBags, bands: np.ndarray, threshold: float) -> None:
        _, shingle_ids, doc_freqs = np.unique(
            bags.shingles.values, return_inverse=True, return_counts=True
        )
        self._shingles = RaggedArray(shingle_ids, bags.shingles.offsets)
        self._weights = bags.weights
        self._sizes = self._shingles.lengths
        self._shared = np.bincount(
            self._shingles.owners, bags.weights.values * (doc_freqs[shingle_ids] > 1)
        )
        self._weight_of = np.zeros(len(doc_freqs))
        self._bands = bands
        self._threshold = threshold - _EPSILON

    def _may_suffice(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left > 0) & (
            left * right >= self._threshold * (left + right - left * right)
        )

    def similar_to(self, query_id: int, candidate_mask: np.ndarray) -> list[int]:
        candidates = np.flatnonzero(
            candidate_mask & self._may_suffice(self._shared[query_id], self._shared)
        )
        candidates = candidates[
            (self._bands[candidates] == self._bands[query_id]).any(axis=1)
        ]
        if not len(candidates):
            return []
        positions = concat_ranges(
            self._shingles.offsets[candidates], self._sizes[candidates]
        )
        offsets = lengths_to_offsets(self._sizes[candidates])
        self._weight_of[self._shingles.row(query_id)] = self._weights.row(query_id)
        query_weights = RaggedArray(
            self._weight_of[self._shingles.values[positions]], offsets
        )
        self._weight_of[self._shingles.row(query_id)] = 0
        candidate_weights = RaggedArray(
            self._weights.values[positions] * (query_weights.values > 0), offsets
        )

        def is_similar(index: int) -> bool:
            common = query_weights.row(index) > 0
            return (
                probability_jaccard(
                    query_weights.row(index)[common],
                    candidate_weights.row(index)[common],
                )
                >= self._threshold
            )

        may_match = self._may_suffice(
            *(
                np.add.reduceat(side.values, offsets[:-1])
                for side in (query_weights, candidate_weights)
            )
        )
        return [
            candidates[index]
            for index in np.flatnonzero(may_match)
            if is_similar(index)
        ]


def _find_spanning_edges(texts: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return the edges of a spanning forest over one tile's components. Visited texts are no longer candidates."""
    bands = texts["bands"].combine_chunks().flatten().to_numpy().reshape(len(texts), -1)
    bags = build_weighted_shingles(texts["text"].combine_chunks(), config.shingle_words)
    tile_index = _TileIndex(bags, bands, config.threshold)
    components = texts["component"].to_numpy()
    unvisited = np.ones(len(texts), bool)
    stack = []
    edges = set()

    def visit_component(text_id: int, root: int) -> None:
        members = np.flatnonzero(unvisited & (components == components[text_id]))
        unvisited[members] = False
        stack.extend(members)
        if components[text_id] != root:
            edges.add((root, components[text_id]))

    for start in range(len(texts)):
        if unvisited[start]:
            visit_component(start, components[start])
        while stack:
            for text_id in tile_index.similar_to(stack.pop(), unvisited):
                visit_component(text_id, components[start])
    endpoints = np.array(sorted(edges), np.int64).reshape(-1, 2)
    return pa.table({"root": endpoints[:, 0], "member": endpoints[:, 1]})


def _merge_components_within_tiles(
    tiles: DataFrame, texts: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Verify the (``tile``, ``node``, ``component``) candidates and return ``nodes`` with their merged components."""
    texts_by_tile = inner_join(tiles, texts, "node").groupBy("tile")
    edges = checkpoint_to_parquet(
        texts_by_tile.applyInArrow(
            lambda tile: _find_spanning_edges(tile, config), "root long, member long"
        )
    )
    # Contract members into their roots first, so only the few edges between different tiles' roots remain.
    roots = checkpoint_to_parquet(
        edges.groupBy("member").agg(F.min("root").alias("root"))
    )
    root_components = connected_components(
        relabel(relabel(edges, "root", roots), "member", roots)
    )
    return checkpoint_to_parquet(
        relabel(relabel(nodes, "component", roots), "component", root_components)
    )


def _assign_blocks(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Sort the texts so that likely matches are adjacent, then split them into blocks of about ``block_bytes``."""
    sorted_nodes = (
        OrderedRows.of(nodes, ["home", "component", "node"])
        .with_running_sum("end", F.col("size"))
        .rows
    )
    return checkpoint_to_parquet(
        sorted_nodes.select(
            "node",
            "home",
            "component",
            F.expr(f"(end - size) DIV {block_bytes} AS block"),
        )
    )


def _build_neighbouring_tiles(blocks: DataFrame) -> DataFrame:
    """Build one tile per block. A text whose ``home`` group starts in an earlier block is also in the previous tile."""
    first_blocks = blocks.groupBy("home").agg(F.min("block").alias("first_block"))
    tile = F.explode(F.sequence(F.greatest("first_block", F.col("block") - 1), "block"))
    return inner_join(blocks, first_blocks, "home").select(
        tile.alias("tile"), "node", "component"
    )


def _find_unresolved_members(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple components, flagging those in each bucket's largest component."""
    members = inner_join(
        buckets.select("bucket", "node"), nodes.select("node", "component"), "node"
    )
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "component"))["component"].alias("main"),
            F.count("*").alias("n_components"),
        )
        .filter("n_components > 1")
    )
    return checkpoint_to_parquet(
        inner_join(members, unresolved_buckets, "bucket").selectExpr(
            "bucket", "node", "component = main AS is_main"
        )
    )


def _build_remaining_tiles(unresolved: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each text to the tiles that pair its block with any block that may contain a new match."""
    members = inner_join(unresolved, blocks.drop("home"), "node")
    target_is_main = F.explode(F.expr("IF(is_main, array(false), array(false, true))"))
    candidate_blocks = members.select(
        "bucket", target_is_main.alias("is_main"), F.col("block").alias("other")
    ).distinct()
    tile = F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other")
    return (
        inner_join(members, candidate_blocks, ["bucket", "is_main"])
        .select(tile.alias("tile"), "node", "component")
        .distinct()
    )


def _find_components(
    docs: DataFrame, distinct_docs: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return (``node``, ``component``) for each distinct text that shares an LSH bucket with another."""
    members = distinct_docs.select("node", F.explode("bands").alias("bucket"))
    leaders = (
        members.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    buckets = checkpoint_to_parquet(inner_join(members, leaders.drop("n"), "bucket"))
    candidates = checkpoint_to_parquet(
        inner_join(
            distinct_docs,
            buckets.groupBy("node").agg(F.min("leader").alias("home")),
            "node",
        )
    )

    all_texts = docs.select(
        _text_digest().alias("digest"), null_to_empty("text").alias("text")
    )
    candidate_texts = all_texts.join(
        broadcast_if_small(candidates.select("digest")), "digest", "left_semi"
    ).distinct()
    texts = checkpoint_to_parquet(
        inner_join(candidate_texts, candidates, "digest").select(
            "node", "bands", "text"
        )
    )

    nodes = candidates.select("node", "home", "size", F.col("node").alias("component"))
    nodes = _merge_components_within_tiles(
        _build_neighbouring_tiles(_assign_blocks(nodes, config.block_bytes)),
        texts,
        nodes,
        config,
    )
    unresolved = _find_unresolved_members(buckets, nodes)
    if not unresolved.isEmpty():
        blocks = _assign_blocks(
            checkpoint_to_parquet(nodes.join(unresolved, "node", "left_semi")),
            config.block_bytes,
        )
        nodes = _merge_components_within_tiles(
            _build_remaining_tiles(unresolved, blocks), texts, nodes, config
        )
    return nodes.select("node", "component")


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per input row: ``doc_id``, ``class_id``, ``class_size``, ``kept`` and the text's ``digest``.

    A cluster is a connected component of the similarity graph. Its ``class_id`` is its lowest ``doc_id``, and that
    document is kept. The result does not depend on input partitioning or block size.

    Null, empty and blank texts form one cluster. Rows with the same ID and text are treated as one document and get
    the same result. Ties between different texts with the same ID are broken by digest, and null IDs sort last.
    Other columns are ignored, and empty input returns no rows.
    """
    signatures = _with_signatures(docs, config)
    distinct_docs = checkpoint_to_parquet(
        signatures.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("node", "size", "doc_id")),
            F.count("*").alias("n_rows"),
            F.first("bands").alias("bands"),
        )
    )
    labelled = left_join(
        distinct_docs.drop("bands", "size"),
        _find_components(docs, distinct_docs, config),
        "node",
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    representative = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    clusters = labelled.groupBy("component").agg(
        representative.alias("first"), F.sum("n_rows").alias("class_size")
    )
    clusters_by_digest = inner_join(
        labelled.select("digest", "component"), clusters, "component"
    )
    return inner_join(
        signatures.select("doc_id", "digest"), clusters_by_digest, "digest"
    ).selectExpr(
        "doc_id",
        "first.doc_id AS class_id",
        "class_size",
        "doc_id <=> first.doc_id AND digest = first.digest AS kept",
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns."""
    duplicates = (
        cluster_near_duplicates(docs, config)
        .filter("NOT kept")
        .select("doc_id", "digest")
    )
    isolator = ColumnIsolator(docs)
    keyed = isolator.hide(doc_id=F.col("doc_id").cast("long"), digest=_text_digest())
    return isolator.restore(
        anti_join(keyed, broadcast_if_small(duplicates), ["doc_id", "digest"])
    )
