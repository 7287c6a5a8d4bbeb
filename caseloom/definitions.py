"""Reference implementations of the jobs in DuckDB SQL, used to test the Spark code.

Each definition is a ``.sql`` file next to its job, written for clarity rather than scale. It may query
``clean_<table>`` (an input table with missing values converted to null) and any other definitions
declared in a ``-- uses:`` line. ``$blanks`` expands to the whitespace characters, ``$markers``
to the list of missing-value markers and ``$number`` to the regex for a valid number.
"""

import re
from pathlib import Path
from string import Template

from caseloom.functions.text import MISSING_MARKERS, WHITE_SPACE
from caseloom.sources.schemas import INPUT_SCHEMAS, REAL, TEXT

_PLACEHOLDERS = {
    "blanks": f"decode(from_hex('{WHITE_SPACE.encode().hex()}'))",
    "markers": str(MISSING_MARKERS),
    "number": r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'",
}


def load_definition(name: str) -> str:
    """Load a definition as a single SQL statement over views named after the input tables."""
    return build_standalone_sql(_read_sql(name))


def build_standalone_sql(sql: str) -> str:
    """Prepend a statement's dependencies as CTEs and substitute the placeholders."""
    ctes: dict[str, str] = {}

    def add_dependencies(query: str) -> None:
        dependencies = re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses:(.*)", query, re.MULTILINE))
        )
        for name in dependencies:
            add_dependencies(_read_sql(name))
            ctes.setdefault(name, _read_sql(name))
        for table in re.findall(r"\bclean_(\w+)", query):
            ctes.setdefault(f"clean_{table}", _build_cleaning_sql(table))

    add_dependencies(sql)
    cte_sql = ",\n".join(
        f"{name} AS (\n{query}\n)" for name, query in (ctes | {"result": sql}).items()
    )
    return Template(f"WITH {cte_sql}\nSELECT * FROM result").safe_substitute(
        _PLACEHOLDERS
    )


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return path.read_text()


def _build_cleaning_sql(table: str) -> str:
    missing_predicates = {TEXT: "{0} IN $markers", REAL: "isnan({0})"}
    select_exprs = (
        f"CASE WHEN NOT {missing_predicates.get(field.dataType, 'false')} THEN {{0}} END AS {{0}}".format(
            field.name
        )
        for field in INPUT_SCHEMAS[table]
    )
    return f"SELECT {', '.join(select_exprs)} FROM {table}"
