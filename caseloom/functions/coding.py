"""Map source codes and conditions to registry codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseloom.functions.text import quoted, to_sql_literal

# Maps source values to registry values. Both keys and values may be null.
CodeMap = Mapping[str | None, str | None]


def decode(column: str, mapping: CodeMap) -> Column:
    """Map codes to their values, returning null for unmapped codes."""
    return _build_case_expression(column, mapping, otherwise="CAST(NULL AS string)")


def recode(column: str, mapping: CodeMap) -> Column:
    """Map codes to their values (possibly null), leaving unmapped codes unchanged. Rules are not chained."""
    return _build_case_expression(column, mapping, otherwise=quoted(column))


def _build_case_expression(column: str, mapping: CodeMap, otherwise: str) -> Column:
    cases = [
        f"WHEN {quoted(column)} <=> {to_sql_literal(code)} THEN {to_sql_literal(value)}"
        for code, value in mapping.items()
    ]
    return F.expr(
        f"CASE {' '.join(cases)} ELSE {otherwise} END" if cases else otherwise
    )


def set_where(value: Column, assignments: Sequence[tuple[Column, Column]]) -> Column:
    """Overwrite ``value`` where a condition is true. The last matching condition takes precedence."""
    for condition, replacement in assignments:
        value = F.when(condition, replacement).otherwise(value)
    return value


def label_condition(
    condition: Column, if_true: str = "Yes", otherwise: str = "No"
) -> Column:
    """Map a boolean condition to one of two labels, treating null as false."""
    return F.when(condition, if_true).otherwise(otherwise)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
