"""String helpers for missing-value markers, whitespace and SQL quoting."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings treated as null in exports. 'Null', 'None' and whitespace-only strings are regular values.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Some sources use this for missing values. It is only converted to null when a job opts in.
NULL_SENTINEL = "Null"

# Unicode whitespace characters and the four ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str | None) -> str:
    """Format a string as an SQL literal. '{' is also escaped to prevent Spark's '${...}' variable substitution."""
    return "NULL" if value is None else "'" + re.sub(r"([\\'{])", r"\\\1", value) + "'"


def strip(column: str) -> Column:
    """Remove leading and trailing whitespace, including the tabs and no-break spaces that Spark's ``trim`` leaves.

    Trimming this many characters is slow, so values that start and end with visible ASCII skip the trim.
    """
    col_ref = quoted(column)
    is_trimmed = f"{col_ref} >= '!' AND {col_ref} <= '~' AND ascii(substring({col_ref}, -1)) BETWEEN 33 AND 126"
    return F.expr(
        f"IF({is_trimmed}, {col_ref}, btrim({col_ref}, {to_sql_literal(WHITE_SPACE)}))"
    )


def extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the first capture group of a full match, ignoring surrounding whitespace, or null if there is no match."""
    padding = f"[{WHITE_SPACE}]*+"
    return F.nullif(
        F.regexp_extract(text, rf"\A{padding}{pattern}{padding}\z", 1), F.lit("")
    )


def normalize_column(column: str) -> Column:
    """Trim a column and lowercase ASCII letters for locale-independent comparison of manually entered names."""
    return F.translate(strip(column), string.ascii_uppercase, string.ascii_lowercase)


def normalize_text(text: str) -> str:
    """Apply the same transformation as :func:`normalize_column` to a Python string."""
    return text.strip(WHITE_SPACE).translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def sentinel_to_null(text: Column | str, sentinel: str = NULL_SENTINEL) -> Column:
    """Replace exact matches of ``sentinel`` with null."""
    return F.nullif(text, F.lit(sentinel))


def parent_folder(path: Column | str) -> Column:
    """Return the name of a file's parent folder, or null if the path has no '/'."""
    return F.try_element_at(F.split(path, "/"), F.lit(-2))
