"""The curators' two hand-kept tables: the mapping sheets and the data dictionary.

They decide which expressions a job is built from, so they are read into Python once, behind a size
check. The sheets that are mere lookups are exempt from it: the stages join them as tables of any size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from caseloom.functions.coding import CodeMap
from caseloom.sources.schemas import REAL, TEXT, WHOLE

MAX_METADATA_ROWS = 100_000
LOOKUP_SHEETS = ("gender", "solid_histology", "rms_histology")

# Dictionary types that are not text.
NUMERIC_TYPES = {"Float": REAL, "Integer": WHOLE}

# The values that each coded column may hold.
Codebook = dict[str, list[str]]


class OversizedMetadataError(ValueError):
    """A table that must be read into Python has too many rows."""


def _collect_ordered_rows(
    df: DataFrame, columns: Sequence[str], what: str
) -> list[Row]:
    rows = df.selectExpr(*columns).take(MAX_METADATA_ROWS + 1)
    if len(rows) > MAX_METADATA_ROWS:
        raise OversizedMetadataError(f"{what} has more than {MAX_METADATA_ROWS} rows")
    return sorted(rows, key=lambda row: row.row_no)


class Rule(NamedTuple):
    """One row of a mapping sheet."""

    row_no: int
    sheet: str
    source_var: str | None
    source_value: str | None
    dest_var: str | None
    dest_value: str | None
    dest_label: str | None


@dataclass(frozen=True)
class RuleBook:
    """All mapping sheets, in row order. Where rules share a key, the last one wins."""

    rules: Sequence[Rule]
    left_out: Sequence[str] = ()

    @classmethod
    def from_table(cls, table: DataFrame) -> RuleBook:
        """Load the stacked sheets, without the lookups if there are too many rows with them."""
        try:
            return cls(
                [
                    Rule(*row)
                    for row in _collect_ordered_rows(
                        table, Rule._fields, "The rule table"
                    )
                ]
            )
        except OversizedMetadataError:
            others = table.filter(~F.col("sheet").isin(*LOOKUP_SHEETS))
            return cls(
                [
                    Rule(*row)
                    for row in _collect_ordered_rows(
                        others, Rule._fields, "The rule table"
                    )
                ],
                LOOKUP_SHEETS,
            )

    def sheet(self, name: str) -> list[Rule]:
        """Give one sheet's rows."""
        if name in self.left_out:
            raise OversizedMetadataError(
                f"The lookup sheets are too large to load {name!r}; read it as a table"
            )
        return [rule for rule in self.rules if rule.sheet == name]

    def code_maps(self, sheet: str) -> dict[str, CodeMap]:
        """Give a sheet's code rules by source column."""
        maps = defaultdict(dict)
        for rule in self.sheet(sheet):
            if rule.source_var is not None:
                maps[rule.source_var][rule.source_value] = rule.dest_value
        return dict(maps)

    def new_names(self, sheet: str) -> dict[str, str]:
        """Give the registry column that a sheet names for each source column."""
        return {
            rule.source_var: rule.dest_var
            for rule in self.sheet(sheet)
            if rule.source_var and rule.dest_var
        }

    def suppliers(self, sheet: str, columns: Sequence[str]) -> dict[str, str]:
        """Map the names that columns have after a sheet's renames to their own. Of rivals, the later rule's wins."""
        naming = {
            rule.source_var: rule
            for rule in self.sheet(sheet)
            if rule.source_var in columns and rule.dest_var
        }
        renamed = {rule.dest_var: rule.source_var for rule in sorted(naming.values())}
        return {name: name for name in columns if name not in naming} | renamed

    def lookup(self, sheet: str) -> CodeMap:
        """Give a sheet that serves one column as a single map."""
        return {rule.source_value: rule.dest_value for rule in self.sheet(sheet)}

    def column_list(self, sheet: str) -> list[str]:
        """Give the source columns that a sheet lists."""
        return [
            rule.source_var for rule in self.sheet(sheet) if rule.source_var is not None
        ]

    def outline(self, sheet: str) -> list[tuple[str | None, str | None]]:
        """Give (value, heading) pairs of a sheet that writes each heading only on its group's first row.

        The sheet's first row is a legend, and is skipped.
        """
        pairs, heading = [], None
        for rule in self.sheet(sheet)[1:]:
            heading = rule.dest_value or heading
            pairs.append((rule.source_value, heading))
        return pairs

    @property
    def codebook(self) -> Codebook:
        """The allowed values of each coded column. A column that is named without values allows none."""
        allowed = defaultdict(set)
        for rule in self.sheet("codebook"):
            if rule.dest_var is not None:
                allowed[rule.dest_var].add(rule.dest_value)
        return {column: sorted(values - {None}) for column, values in allowed.items()}


class Variable(NamedTuple):
    """One row of the data dictionary: a column of a target table."""

    row_no: int
    target_table: str
    variable_name: str
    data_type: str | None
    is_nullable: str | None
    primary_key: str | None
    display_filter: str | None


@dataclass(frozen=True)
class Dictionary:
    """The columns of the target tables, in their published order."""

    variables: Sequence[Variable]

    @classmethod
    def from_table(cls, table: DataFrame) -> Dictionary:
        """Load the dictionary."""
        rows = _collect_ordered_rows(table, Variable._fields, "The data dictionary")
        return cls([Variable(*row) for row in rows if row.variable_name is not None])

    def names(self, **wanted: str) -> list[str]:
        """Name, once each and in order, the variables whose attributes have the wanted values."""
        fitting = (
            variable.variable_name
            for variable in self.variables
            if all(
                getattr(variable, attribute) == value
                for attribute, value in wanted.items()
            )
        )
        return list(dict.fromkeys(fitting))

    @property
    def required(self) -> list[str]:
        """The columns that may not be null in some target table."""
        return self.names(is_nullable="No")

    def schema(self, table: str) -> StructType:
        """Give a target table's schema. Of several types for one column, the strictest holds."""
        types = dict.fromkeys(self.names(target_table=table), TEXT)
        for declared, data_type in NUMERIC_TYPES.items():
            types |= dict.fromkeys(
                self.names(target_table=table, data_type=declared), data_type
            )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def columns(self, table: str) -> StructType:
        """Give the schema that a target table is written with. A column's first row says its type."""
        types = {}
        for variable in self.variables:
            if variable.target_table == table:
                types.setdefault(
                    variable.variable_name, NUMERIC_TYPES.get(variable.data_type, TEXT)
                )
        return StructType(
            [StructField(name, data_type) for name, data_type in types.items()]
        )

    def beyond(self, table: str, known: StructType) -> StructType:
        """Give the target table's columns that a schema has in no spelling of upper and lower case."""
        taken = {name.lower() for name in known.names}
        return StructType(
            [field for field in self.columns(table) if field.name.lower() not in taken]
        )

    def in_order(self, table: str, columns: Sequence[str]) -> list[str]:
        """Sort column names as the dictionary does. Names that it lacks come last instead of being lost."""
        places = {
            name: place for place, name in enumerate(self.names(target_table=table))
        }
        return sorted(columns, key=lambda name: places.get(name, len(places)))
