"""Null-safe equi-joins that tolerate key skew.

Use :func:`left_join` when the right side has one or a few rows per key, and :func:`salted_left_join`
when it may have many.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.text import quoted
from caseloom.operators.columns import rename_columns, union_by_name

# One shared key, several shared keys, or a mapping from left to right column names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

ROWS_PER_BLOCK = 1_000
MAX_BLOCKS = 4_096
MAX_SPLIT_KEYS = 10_000

# Keys are hashed into buckets. A bucket is skewed if it exceeds both the row threshold and SKEW_FACTOR times the mean.
N_BUCKETS = 4_096
SKEW_ROW_THRESHOLD = 10_000
SKEW_FACTOR = 4


def _join(
    left: DataFrame, right: DataFrame, on: JoinKeys, how: str, match_nulls: bool = True
) -> DataFrame:
    """Join with ``<=>`` and drop the right side's join keys.

    ``<=>`` is used even when nulls must not match. Spark shuffles a null-safe join on derived key
    expressions, so it never inherits an aggregate's partitioning and adaptive query execution can split
    skewed partitions. Only two consecutive null-safe joins on the same keys would share a shuffle.
    """
    keys = [on] if isinstance(on, str) else on
    key_map = dict(keys) if isinstance(keys, Mapping) else {name: name for name in keys}
    aliases = {name: f"_key_{index}" for index, name in enumerate(key_map.values())}
    right = rename_columns(right, aliases)
    if not match_nulls:
        right = right.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    if how in ("left", "inner") and (shared := set(left.columns) & set(right.columns)):
        key_map = {
            (f"{lkey}_x" if lkey in shared else lkey): rkey
            for lkey, rkey in key_map.items()
        }
        left = rename_columns(left, {name: f"{name}_x" for name in shared})
        right = rename_columns(right, {name: f"{name}_y" for name in shared})
    condition = " AND ".join(
        f"{quoted(lkey)} <=> {aliases[rkey]}" for lkey, rkey in key_map.items()
    )
    return left.join(right, F.expr(condition), how).drop(*aliases.values())


def left_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, match_nulls: bool = True
) -> DataFrame:
    """Left-join two DataFrames. Overlapping column names get the suffixes '_x' and '_y'."""
    return _join(left, right, on, "left", match_nulls)


def inner_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, match_nulls: bool = True
) -> DataFrame:
    """Like :func:`left_join`, but drop unmatched left rows."""
    return _join(left, right, on, "inner", match_nulls)


def anti_join(
    left: DataFrame, right: DataFrame, on: JoinKeys, match_nulls: bool = True
) -> DataFrame:
    """Return the left rows that have no match on the right."""
    return _join(left, right, on, "left_anti", match_nulls)


def semi_join_any(df: DataFrame, key: str, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return rows whose key appears in any of the single-column DataFrames, without duplicating them."""
    return _join(
        df,
        union_by_name(keys.toDF(key) for keys in key_dfs).distinct(),
        key,
        "left_semi",
    )


def count_unmatched_keys(
    df: DataFrame, reference: DataFrame, keys: Sequence[str], count_col: str = "n_rows"
) -> DataFrame:
    """Return the distinct keys missing from ``reference``, with row counts. Null keys are always unmatched."""
    key_counts = df.groupBy(*keys).agg(F.count("*").alias(count_col))
    return anti_join(
        key_counts, reference.select(*keys).distinct(), keys, match_nulls=False
    )


def count_by_key(df: DataFrame, key: str, count_col: str = "n_rows") -> DataFrame:
    """Count the rows for each non-null key."""
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias(count_col))
    )


def attach_count(
    parents: DataFrame, counts: DataFrame, on: JoinKeys, count_col: str
) -> DataFrame:
    """Join ``count_col`` onto each parent row, defaulting to 0 for unmatched or null keys."""
    return left_join(parents, counts, on, match_nulls=False).withColumn(
        count_col, F.coalesce(count_col, F.lit(0))
    )


def roll_up_counts(
    counts: DataFrame, links: DataFrame, key: str, count_col: str
) -> DataFrame:
    """Roll counts up one level of a hierarchy given as (child, parent) rows.

    The result has the same columns as ``counts``, aggregated by parent. Duplicate links count once per
    occurrence, as if the underlying rows had been joined, but only the counts are shuffled.
    """
    link_counts = (
        links.toDF(key, "_parent")
        .groupBy(key, "_parent")
        .agg(F.count("*").alias("_n_listings"))
    )
    joined = inner_join(link_counts, counts, key)
    return joined.groupBy(F.col("_parent").alias(key)).agg(
        F.sum(F.col(count_col) * F.col("_n_listings")).alias(count_col)
    )


def salted_left_join(
    parents: DataFrame,
    children: Sequence[DataFrame],
    key: str,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Left-join several child tables on one key, returning every combination of a parent's child rows.

    Adaptive query execution cannot split the right side of a left join, so skewed keys are salted here.
    Each side's rows for such a key are hashed into blocks, and each combination of blocks is joined separately.
    Only the ``MAX_SPLIT_KEYS`` most skewed keys are salted, which bounds the broadcast size. Any other key
    is joined unsalted and accounts for less than ``1 / MAX_SPLIT_KEYS`` of the work.
    """
    sides = [parents, *children]
    count_cols = [f"_n_blocks_{index}" for index in range(len(sides))]
    salt_cols = [f"_block_{index}" for index in range(len(sides))]
    skewed_keys = F.broadcast(_find_skewed_keys(sides, key, count_cols, rows_per_block))
    has_parents = f"{count_cols[0]} IS DISTINCT FROM 0"

    def add_salt(side: DataFrame, side_salt_col: str) -> DataFrame:
        # Unlike a random salt, this hash is stable across task retries; the partition ID still spreads duplicates.
        row_hash = (
            f"xxhash64(spark_partition_id(), {', '.join(map(quoted, side.columns))})"
        )
        salt_exprs = [
            (
                f"pmod({row_hash}, greatest({count_col}, 1)) AS {salt_col}"
                if salt_col == side_salt_col
                else f"explode(sequence(0, greatest({count_col}, 1) - 1)) AS {salt_col}"
            )
            for count_col, salt_col in zip(count_cols, salt_cols)
        ]
        return (
            left_join(side, skewed_keys, key)
            .filter(has_parents)
            .selectExpr("*", *salt_exprs)
        )

    joined = add_salt(parents, salt_cols[0])
    for child, count_col, salt_col in zip(children, count_cols[1:], salt_cols[1:]):
        child = (
            add_salt(child, salt_col)
            .drop(*count_cols)
            .withColumn("_found", F.lit(True))
        )
        # A block may be empty by chance; this must not produce an unmatched row for a parent that has children.
        joined = left_join(joined, child, [key, *salt_cols]).filter(
            f"_found OR coalesce({count_col}, 0) = 0"
        )
        joined = joined.drop("_found")
    return joined.drop(*count_cols, *salt_cols)


def build_hot_key_filter(df: DataFrame, key: str) -> Column | None:
    """Return a filter that matches all hot keys, with a few false positives, or None if no key is hot."""
    bucket = F.pmod(F.xxhash64(quoted(key)), F.lit(N_BUCKETS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(
        SKEW_ROW_THRESHOLD, SKEW_FACTOR * sum(bucket_sizes.values()) / N_BUCKETS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None


def _find_skewed_keys(
    sides: Sequence[DataFrame], key: str, count_cols: Sequence[str], rows_per_block: int
) -> DataFrame:
    """Return the keys that need more than one block on any side, with the block count for each side."""
    keys = union_by_name(
        side.selectExpr(quoted(key), f"{index} AS _side")
        for index, side in enumerate(sides)
    )
    n_blocks = [
        F.expr(
            f"least(ceil(count_if(_side = {index}) / {rows_per_block}), {MAX_BLOCKS}) AS {count_col}"
        )
        for index, count_col in enumerate(count_cols)
    ]
    n_combinations = reduce(
        mul, (F.expr(f"greatest({count_col}, 1D)") for count_col in count_cols)
    )
    skewed_keys = keys.groupBy(quoted(key)).agg(*n_blocks).filter(n_combinations > 1)
    return skewed_keys.orderBy(n_combinations.desc(), quoted(key)).limit(MAX_SPLIT_KEYS)
