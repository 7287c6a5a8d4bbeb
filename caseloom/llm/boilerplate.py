"""Removing lines that many different sites share, with built-in functions only.

What marks a line as boilerplate is its spread, not its count: a line repeated on one site is that site's
content. Every line's sites are counted in a HyperLogLog sketch, which merges within each task and has a bounded
size however common the line is. Only lines whose estimate is too close to the threshold are counted exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.frames import ColumnIsolator, let, with_fields
from caseloom.operators.joins import inner_join, left_join
from caseloom.sources.workspace import checkpoint_to_parquet

MIN_SITES = 10
SKETCH_BITS = 12

# An estimate is trusted if it lies more than this many standard errors, and one site, from the threshold.
SKETCH_MARGIN_STD_ERRORS = 5


def _row_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def extract_line_occurrences(
    docs: DataFrame, site: Column | str = "source"
) -> DataFrame:
    """List the lines that are not blank: ``row``, ``position``, ``site_hash`` and ``line_hash``.

    Lines are compared by a 64-bit hash, without the blanks, tabs and carriage returns at their ends.
    """
    keyed = docs.select(
        _row_key().alias("row"), F.xxhash64(site).alias("site_hash"), "text"
    )
    lines = keyed.select(
        "row",
        "site_hash",
        F.posexplode(F.split("text", "\n")).alias("position", "line"),
    )
    bare = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter(
        F.col("line") != ""
    )
    return bare.withColumn("line_hash", F.xxhash64("line")).drop("line")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Find the lines of at least ``min_sites`` sites: ``line_hash`` and the lowest ``first_doc_id`` with it."""
    margin = 1 + min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / 2 ** (sketch_bits / 2)
    estimated = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site_hash", sketch_bits)).alias(
            "estimate"
        ),
        F.min("row.doc_id").alias("first_doc_id"),
    )
    possible = checkpoint_to_parquet(
        estimated.filter(F.col("estimate") >= min_sites - margin)
    )
    is_certain = F.col("estimate") > min_sites + margin
    recounted = (
        inner_join(
            occurrences.select("line_hash", "site_hash"),
            possible.filter(~is_certain),
            "line_hash",
        )
        .groupBy("line_hash", "first_doc_id")
        .agg(F.count_distinct("site_hash").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        possible.filter(is_certain)
        .drop("estimate")
        .unionByName(recounted.drop("n_sites"))
    )


def _remove_lines_at(lines: Column, positions: Column) -> Column:
    remaining = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), positions)
    return F.array_join(F.transform(remaining, lambda position: lines[position]), "\n")


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Take the lines of at least ``min_sites`` sites out of ``text``, and count them in ``n_removed_lines``.

    With ``keep_first``, the document with the lowest ``doc_id`` keeps such a line, so that an article which many
    sites copied survives once. The texts are shuffled once, and everything else moves as hashes.

    Every row stays, and repeated rows get the same result. Blank lines are never removed, null and empty texts
    stay as they are, and a text that loses all its lines is empty. All null sites count as one site. A row
    without an ID is never the first.
    """
    occurrences = checkpoint_to_parquet(extract_line_occurrences(docs, site))
    removed = inner_join(
        occurrences,
        find_boilerplate_lines(occurrences, min_sites, sketch_bits),
        "line_hash",
    )
    if keep_first:
        removed = removed.filter("row.doc_id IS NULL OR row.doc_id != first_doc_id")
    cuts = removed.groupBy("row").agg(F.collect_set("position").alias("positions"))

    own = ColumnIsolator(docs)
    text = F.col("old_text")
    positions = F.col("positions")
    shortened = let(
        F.split(text, "\n"), lambda lines: _remove_lines_at(lines, positions)
    )
    new_text = F.when(positions.isNull(), text).otherwise(shortened)
    n_removed = F.coalesce(F.array_size(positions), F.lit(0)).cast("long")
    marked = left_join(own.hide(row=_row_key(), old_text="text"), cuts, "row")
    cleaned = with_fields(
        marked, F.struct(new_text.alias("text"), n_removed.alias("n_removed_lines"))
    )
    return own.restore(cleaned, "text", "n_removed_lines")
