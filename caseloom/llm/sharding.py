"""Cutting a table into shards of equal size by histogram sort, with built-in functions only.

Candidate boundaries are laid over the key range, and one aggregation counts the exact rows and bytes between
them. Where no candidate is close enough to a shard's ideal end, finer ones are laid over that stretch and
counted in turn (Kale and Krishnan, "A comparison based parallel sorting algorithm", 1993). Only then are the
rows exchanged, once. The same counts tell where each stretch begins within its shard, so a shard of any size
is numbered by many tasks.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caseloom.llm.frames import ColumnIsolator, array_literal, null_to_empty
from caseloom.operators.ordering import with_range_number
from caseloom.sources.workspace import checkpoint_to_parquet

TOLERANCE = 0.01

# One pass lays at most about this many candidates over one stretch, and over all stretches with a shard's end.
PROBES_PER_RANGE = 256
PROBES_PER_PASS = 2**16

# Rows are exchanged in stretches of about this weight, unless there would be too many.
RANGE_BYTES = 2**27
MAX_RANGES = 2**15
_ROW_OVERHEAD = 64

_MEMBER_BITS = 24


class _KeyRange(NamedTuple):
    """The rows from one key to another, both of which occur."""

    low: int
    high: int
    n_rows: int
    n_bytes: int

    @property
    def weight(self) -> int:
        return self.n_bytes + _ROW_OVERHEAD * self.n_rows

    def joined(self, following: _KeyRange) -> _KeyRange:
        return _KeyRange(
            self.low,
            following.high,
            self.n_rows + following.n_rows,
            self.n_bytes + following.n_bytes,
        )


def grouped_key(group: Column, member: Column) -> Column:
    """Make a key that shuffles the groups, keeps each group's members adjacent, and still tells them apart."""
    within = F.xxhash64(member).bitwiseAND(2**_MEMBER_BITS - 1)
    return F.shiftleft(F.xxhash64(group), _MEMBER_BITS).bitwiseOR(within)


def _lookup_by_range(values: Sequence[int], element_type: str = "long") -> Column:
    return F.get(array_literal(values, element_type), F.col("stretch") - 1)


def _split_key_ranges(
    keys: DataFrame, n_probes: Mapping[_KeyRange, int]
) -> list[_KeyRange]:
    """Cut each given stretch into about so many of equal width, and count them exactly."""
    stretches = sorted(n_probes)
    shifts = [
        ((stretch.high - stretch.low) // n_probes[stretch]).bit_length()
        for stretch in stretches
    ]
    counted = (
        with_range_number(
            keys, "stretch", "key", [stretch.low for stretch in stretches]
        )
        .filter(
            F.col("key") <= _lookup_by_range([stretch.high for stretch in stretches])
        )
        .groupBy(
            "stretch",
            F.call_function(
                "shiftright", F.col("key"), _lookup_by_range(shifts, "int")
            ).alias("probe"),
        )
        .agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
    )
    return [_KeyRange(*row[2:]) for row in counted.collect()]


def _find_shard_boundaries(
    stretches: Sequence[_KeyRange], n_shards: int, tolerance: float
) -> tuple[list[int], set[_KeyRange]]:
    """Give the best boundary for each shard's end, and the stretches in which a better one must be sought."""
    below = [0, *accumulate(stretch.n_bytes for stretch in stretches)]
    boundaries, unsettled = [], set()
    for shard in range(1, n_shards if stretches else 0):
        ideal = below[-1] * shard / n_shards
        inside = min(bisect_right(below, ideal), len(stretches)) - 1
        error, boundary = min(
            (abs(below[side] - ideal), side) for side in (inside, inside + 1)
        )
        boundaries.append(boundary)
        if 2 * error > tolerance * below[-1] / n_shards:
            unsettled.add(stretches[inside])
    return boundaries, unsettled


def _plan_shards(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[list[_KeyRange]]:
    """Give each shard's stretches, in key order."""
    stretches = sorted(
        _split_key_ranges(
            keys, {_KeyRange(-(2**63), 2**63 - 1, 0, 0): PROBES_PER_RANGE}
        )
    )
    total = sum(stretch.weight for stretch in stretches)
    n_tasks = 4 * keys.sparkSession.sparkContext.defaultParallelism
    max_weight = total / min(MAX_RANGES, max(n_tasks, total / RANGE_BYTES))
    while True:
        boundaries, unsettled = _find_shard_boundaries(stretches, n_shards, tolerance)
        n_probes = {
            one: 2 * math.ceil(one.weight / max_weight)
            for one in stretches
            if one.weight > max_weight
        }
        for one in unsettled:
            n_probes[one] = max(
                n_probes.get(one, 2),
                min(PROBES_PER_RANGE, PROBES_PER_PASS // len(unsettled)),
            )
        n_probes = {one: count for one, count in n_probes.items() if one.low < one.high}
        if not n_probes:
            return [
                _merge_key_ranges(stretches[a:b], max_weight)
                for a, b in pairwise([0, *boundaries, len(stretches)])
            ]
        stretches = sorted(
            [
                *(one for one in stretches if one not in n_probes),
                *_split_key_ranges(keys, n_probes),
            ]
        )


def _merge_key_ranges(
    stretches: Sequence[_KeyRange], max_weight: float
) -> list[_KeyRange]:
    merged: list[_KeyRange] = []
    for stretch in stretches:
        if merged and merged[-1].weight + stretch.weight <= max_weight:
            merged[-1] = merged[-1].joined(stretch)
        else:
            merged.append(stretch)
    return merged


def shard_by_size(
    df: DataFrame,
    key: Column,
    size: Column,
    n_shards: int,
    ties_by: Column,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Sort rows by a repeatable 64-bit ``key`` into shards: add ``shard`` and ``slot``, both counted from 0.

    Each shard's total ``size`` lies within ``tolerance`` of an equal share, as far as the rows of one key, which
    are never parted, allow. Slots have no gaps and follow the key, then ``ties_by``; repeated rows get a slot
    each. Null keys come first and null sizes count as 0. With few rows, or none, some shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("At least one shard is needed.")
    own = ColumnIsolator(df)
    keyed = own.hide(
        key=F.coalesce(key.cast("long"), F.lit(-(2**63))),
        size=F.greatest(size.cast("long"), F.lit(0)),
        tie=ties_by,
    )
    shards = _plan_shards(
        checkpoint_to_parquet(keyed.select("key", "size")), n_shards, tolerance
    )
    lows = [stretch.low for stretches in shards for stretch in stretches]
    numbers = [number for number, stretches in enumerate(shards) for _ in stretches]
    first_slots = [
        slot
        for own_ in shards
        for slot in [0, *accumulate(one.n_rows for one in own_)][:-1]
    ]

    place = F.row_number().over(Window.partitionBy("stretch").orderBy("key", "tie")) - 1
    placed = with_range_number(keyed, "stretch", "key", lows).withColumn("place", place)
    slots = {
        "shard": _lookup_by_range(numbers, "int"),
        "slot": _lookup_by_range(first_slots) + F.col("place"),
    }
    return own.restore(placed.withColumns(slots), "shard", "slot")


def stored_size(text: Column | str) -> Column:
    """Give the bytes that a text takes in a shard: its UTF-8 and one separator."""
    return F.octet_length(null_to_empty(text)).cast("long") + 1


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Shard documents by their bytes, in an order that mixes sources but keeps equal texts adjacent.

    Equal texts share a shard unless they are so heavy together that the balance needs them parted.
    """
    key = grouped_key(null_to_empty("text"), F.col("doc_id"))
    return shard_by_size(
        docs, key, stored_size("text"), n_shards, F.col("doc_id"), tolerance
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one new folder per shard, without another exchange. Each file is in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
