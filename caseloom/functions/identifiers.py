"""Format and parse IDs."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseloom.functions.text import extract_full_match, quoted


@dataclass(frozen=True)
class IdFormat:
    """Sequential ID format: a prefix followed by a number zero-padded to at least ``width`` digits."""

    prefix: str
    width: int = 6
    max_digits: int = 15

    def render(self, number: Column) -> Column:
        """Format a number as an ID, preserving nulls. Numbers longer than ``width`` are not truncated."""
        digits = number.cast("string")
        return prefix_key(
            self.prefix,
            F.lpad(digits, F.greatest(F.length(digits), F.lit(self.width)), "0"),
        )

    def parse(self, text: Column | str) -> Column:
        """Extract the number from an ID, ignoring surrounding whitespace. Malformed IDs return null."""
        return extract_full_match(
            text, f"{re.escape(self.prefix)}([0-9]{{1,{self.max_digits}}})"
        ).cast("long")


def prefix_key(prefix: str, key: Column) -> Column:
    """Build a record ID from a source prefix and source key. A null key returns null."""
    return F.concat(F.lit(prefix), key.cast("string"))


def fingerprint(*columns: str) -> Column:
    """Return a null-safe 64-bit hash of the columns, to compare rows sharing a key without shuffling full rows."""
    return F.xxhash64(
        *(
            expr
            for name in map(quoted, columns)
            for expr in (F.isnull(name), F.col(name))
        )
    )
