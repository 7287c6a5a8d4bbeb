"""Pack many short string columns into one value to reduce shuffle size.

In a shuffle or sort, each string takes eight extra bytes for its offset and length, plus padding. For codes and
labels, this overhead exceeds the data itself and compresses poorly. A packed value incurs it only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from caseloom.functions.text import quoted

_SEPARATOR, _NULL_MARK = "chr(31)", "chr(30)"

# Each row populates one field. The array is used if any value contains the separator, the null marker or invalid UTF-8.
_PACKED_FIELDS = (
    StructField("_joined_cells", StringType()),
    StructField("_listed_cells", ArrayType(StringType())),
)


@dataclass(frozen=True)
class StringColumnPacker:
    """Packs string columns losslessly. Packed values are equal only if all their original values are equal."""

    columns: Sequence[str]

    def packed_schema(self, schema: StructType) -> StructType:
        """Return the schema after packing."""
        return StructType(
            [
                *(field for field in schema if field.name not in self.columns),
                *_PACKED_FIELDS,
            ]
        )

    def pack(self, df: DataFrame) -> DataFrame:
        """Replace the columns with the packed fields. Missing columns are treated as null."""
        existing_columns = set(df.columns)
        values = [
            f"string({quoted(name) if name in existing_columns else 'NULL'})"
            for name in self.columns
        ]
        null_encoded = ", ".join(f"coalesce({value}, {_NULL_MARK})" for value in values)
        can_concat = f"is_valid_utf8(_text) AND NOT contains(_text, {_SEPARATOR}) AND NOT contains(_text, {_NULL_MARK})"
        return (
            df.selectExpr("*", f"concat_ws(' ', {', '.join(values)}) AS _text")
            .selectExpr("*", f"{can_concat} AS _is_plain")
            .selectExpr(
                "*",
                f"IF(_is_plain, concat_ws({_SEPARATOR}, {null_encoded}), NULL) AS _joined_cells",
                f"IF(_is_plain, NULL, array({', '.join(values)})) AS _listed_cells",
            )
            .drop("_text", "_is_plain", *self.columns)
        )

    def unpack(self, df: DataFrame) -> DataFrame:
        """Replace the packed fields with the original columns, appended after the other columns.

        ``explode`` blocks predicate pushdown, which would repeat the split for each column that a filter references.
        """
        split_expr = f"coalesce(_listed_cells, split(_joined_cells, {_SEPARATOR}))"
        column_exprs = (
            f"IF(isnull(_listed_cells) AND _cells[{index}] = {_NULL_MARK}, NULL, _cells[{index}]) AS {quoted(name)}"
            for index, name in enumerate(self.columns)
        )
        split_df = df.selectExpr("*", f"explode(array({split_expr})) AS _cells")
        return split_df.selectExpr(
            "* EXCEPT (_joined_cells, _listed_cells, _cells)", *column_exprs
        )
