"""Pre-filter a large table against a large key set without shuffling the table.

The keys are reduced to a blocked Bloom filter of bounded size, which is broadcast. It has no false negatives but
allows some false positives, so rows that pass still need an exact join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.sources.workspace import checkpoint_to_parquet

WORDS_PER_BLOCK = 16
KEYS_PER_BLOCK = 64

# Beyond this limit, more keys raise the false positive rate instead of the filter size.
MAX_BLOCKS = 2**18

# A key's hash selects a block, a word in that block, and four bits in that word.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 24, 6)
)
_WORD_INDEX_EXPR = f"int(pmod(shiftright(_hash, 24), {WORDS_PER_BLOCK}))"


def _block(n_blocks: int) -> Column:
    return F.expr(f"pmod(shiftright(_hash, 32), {n_blocks})")


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as (``_block``, ``_words``) rows."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, keys_df: DataFrame) -> BloomFilter:
        """Build a filter from the non-null values of a single-column DataFrame, which is read twice."""
        hashes_df = (
            keys_df.toDF("key").dropna().select(F.xxhash64("key").alias("_hash"))
        )
        n_blocks = min(MAX_BLOCKS, hashes_df.count() // KEYS_PER_BLOCK + 1)
        masks_df = hashes_df.withColumns(
            {
                "_block": _block(n_blocks),
                "word": F.expr(_WORD_INDEX_EXPR),
                "bits": F.expr(_BIT_MASK_EXPR),
            }
        )
        words = ", ".join(
            f"bit_or(IF(word = {word}, bits, 0))" for word in range(WORDS_PER_BLOCK)
        )
        return cls(
            checkpoint_to_parquet(
                masks_df.groupBy("_block").agg(F.expr(f"array({words}) AS _words"))
            ),
            n_blocks,
        )

    def split(self, df: DataFrame, *values: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows where all ``values`` are definitely absent and rows where any may be present.

        The values must have the same data type as the filter's keys.
        """
        blocks_df = F.broadcast(self.blocks)
        flagged_df = df.withColumn("_passes", F.lit(False))
        might_contain = F.expr(
            f"_passes OR coalesce((~_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) = 0, false)"
        )
        for value in values:
            hashed_df = flagged_df.withColumn(
                "_hash", F.when(value.isNotNull(), F.xxhash64(value))
            )
            joined_df = hashed_df.join(
                blocks_df, _block(self.n_blocks) == F.col("_block"), "left"
            )
            flagged_df = joined_df.withColumn("_passes", might_contain).drop(
                "_hash", "_block", "_words"
            )
        return flagged_df.filter("NOT _passes").drop("_passes"), flagged_df.filter(
            "_passes"
        ).drop("_passes")

    def passing(self, df: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` value is in the key set, plus any false positives."""
        return self.split(df, F.col(column))[1]
