"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration joins and aggregates the unresolved rows and checkpoints the result to Parquet, so losing an
executor costs at most one iteration. A node's adjacency list is never collected in one place.

``DataFrame.checkpoint`` is unsuitable because it preserves the plan's size estimate. Every join multiplies
that estimate, so it grows to millions of digits after ten iterations.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import left_join
from caseloom.sources.workspace import checkpoint_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column edge list as (``node``, ``component``) rows.

    Each component is identified by one of its nodes. Nodes with only self-loops are omitted.

    Each iteration assigns the nodes pseudorandom priorities, merges every node into its lowest-priority
    neighbour and drops the resulting self-loops, contracting the graph by a constant fraction (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = checkpoint_to_parquet(_normalize_edges(edges.toDF("a", "b")))
    merges = []
    for seed in count():
        merges.append(checkpoint_to_parquet(_choose_merge_targets(edges, seed)))
        relabelled = relabel(relabel(edges, "a", merges[-1]), "b", merges[-1])
        edges = checkpoint_to_parquet(_normalize_edges(relabelled))
        if edges.isEmpty():
            break
    labels = merges.pop()
    while merges:
        labels = relabel(merges.pop(), "component", labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours, then apply one pointer jump."""
    a, b = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("offer")
    )
    targets = candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))
    return relabel(targets, "component", targets)


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Map a column through a two-column (old, new) lookup table, leaving unmapped values unchanged."""
    labelled = left_join(df, labels.toDF(column, "_label"), column)
    return labelled.withColumn(column, F.coalesce("_label", column)).drop("_label")


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (node, target) pointers, one per node, to terminal nodes: (``node``, ``end``, ``n_steps``).

    A path ends at a node with a null target, or at a target that is not listed as a node. ``end`` and
    ``n_steps`` are null if the path enters a cycle.

    Pointer jumping doubles the distance covered in each iteration. The unresolved node closest to a terminal
    node always resolves in the next iteration, so once an iteration resolves none, only cyclic paths remain.
    """
    paths = pointers.toDF("node", "target").selectExpr(
        "node",
        "coalesce(target, node) AS end",
        "IF(target IS NULL, 0L, 1L) AS n_steps",
        "target IS NULL AS done",
    )
    paths, resolved = checkpoint_to_parquet(paths), []
    n_unresolved = paths.filter("NOT done").count()
    while n_unresolved:
        next_hops = union_by_name([*resolved, paths]).toDF(
            "end", "next_end", "next_steps", "next_done"
        )
        resolved.append(paths.filter("done"))
        paths = checkpoint_to_parquet(
            left_join(paths.filter("NOT done"), next_hops, "end").selectExpr(
                "node",
                "coalesce(next_end, end) AS end",
                "n_steps + coalesce(next_steps, 0) AS n_steps",
                "coalesce(next_done, true) AS done",
            )
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("NOT done").count()
        if n_unresolved == prev_n_unresolved:
            break
    return union_by_name([*resolved, paths]).selectExpr(
        "node", "IF(done, end, NULL) AS end", "IF(done, n_steps, NULL) AS n_steps"
    )
