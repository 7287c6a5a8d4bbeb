"""Parse numbers and dates from manually entered text. Formats are strict: unparseable input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from caseloom.functions.text import extract_full_match, strip

NUMBER_PATTERN = r"([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

_YEAR = "(?!0000)[0-9]{4}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DATE_PATTERN = (
    f"((?:{_YEAR}-[0-9][0-9]-[0-9][0-9]|[0-9][0-9]?/[0-9][0-9]?/{_YEAR})(?: {_TIME})?)"
)


def read_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a double. '3,5', '<1' and 'Infinity' return null."""
    return extract_full_match(text, NUMBER_PATTERN).cast("double")


def read_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``M/d/yyyy``, with an optional ``HH:mm:ss``, as a ``timestamp_ntz``.

    Two-digit years and invalid dates or times return null.
    """
    year_first = F.regexp_replace(
        extract_full_match(text, DATE_PATTERN), r"^(\d+)/(\d+)/(\d+)", "$3-$1-$2"
    )
    return year_first.try_cast("timestamp_ntz")


def parse_as(column: str, data_type: DataType) -> Column:
    """Cast machine-generated text to ``data_type``, returning null if the cast fails.

    Integers such as '3.0' are accepted because spreadsheets write them that way when a column has an empty cell.
    """
    text = strip(column)
    if isinstance(data_type, IntegralType):
        text = F.regexp_replace(text, r"\.0*\z", "")
    return text.try_cast(data_type)


def raise_if_unparsed(parsed: Column, text: Column, field_name: str) -> Column:
    """Return ``parsed``, raising an error if it is null but the source ``text`` is not."""
    parse_error = F.raise_error(F.concat(F.lit(f"Unreadable {field_name}: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))
