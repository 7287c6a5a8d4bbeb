"""Lossless reading and writing of UTF-8 CSV files with headers."""

import csv
import io
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from caseloom.functions.dates import ISO_TIMESTAMP_FORMAT
from caseloom.functions.text import quoted
from caseloom.operators.columns import (
    cast_string_columns,
    nullify_missing_values,
    require_columns,
    union_by_name,
)
from caseloom.sources.files import HadoopFiles

NULL_TEXT = "NULL"

# Initial read size for header detection. The read grows until it covers the entire header.
_HEADER_READ_BYTES = 4_096

# Multiline CSV files are not splittable, so cap the number of records written to each file.
RECORDS_PER_FILE = 100_000

# Metadata columns added by a scan.
FILE_PATH = "_file_path"
FILE_TIME = "_file_time"
FILE_OFFSET = "_file_offset"
CORRUPT_RECORD = "_broken_record"

# Spark's defaults would trim whitespace, escape quotes with a backslash and drop microseconds.
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "nullValue": NULL_TEXT,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": ISO_TIMESTAMP_FORMAT,
}


class UnclosedQuoteError(ValueError):
    """Raised when a file ends inside a quoted field, so all later records would be parsed as part of that field."""


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of CSV files with headers, using NULL for nulls and doubling embedded quotes."""
    double_columns = [
        field.name for field in df.schema if isinstance(field.dataType, DoubleType)
    ]
    formatted = df.withColumns(
        {name: _format_without_exponent(quoted(name)) for name in double_columns}
    )
    formatted.write.options(**WRITE_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE).csv(
        path
    )


def _format_without_exponent(column: str) -> Column:
    """Format large whole numbers, such as person IDs, without Spark's scientific notation (5.006175184E9)."""
    is_large_integer = (
        f"abs({column}) BETWEEN 1e7 AND 1e18 AND {column} = rint({column})"
    )
    return F.expr(
        f"IF({is_large_integer}, CAST({column} AS bigint) || '.0', CAST({column} AS string))"
    )


def scan_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str],
    keep_broken: bool = False,
    headings: Mapping[str, str] | None = None,
    line_breaks: bool = True,
    keep_others: bool = False,
) -> DataFrame:
    """Read columns as strings, adding each record's ``FILE_PATH``, ``FILE_TIME`` and its split's ``FILE_OFFSET``.

    Each path is a file or a folder of files. The header and line separator are detected per file. Columns are
    matched by name or by their entry in ``headings``, in any order, ignoring case and treating spaces as
    underscores. With ``keep_others``, any extra columns are appended. Only empty fields are read as null.

    A missing column or an unclosed quote fails the job. So does a record with too few or too many fields,
    unless ``keep_broken`` is set, in which case its raw text is kept in ``CORRUPT_RECORD``.

    A file that may contain multiline fields is read by a single task. Pass ``line_breaks=False`` for sources
    that never contain them, so that large files can be split.
    """
    column_headers = {name: (headings or {}).get(name, name) for name in columns}
    paths_by_layout = _group_files_by_layout(HadoopFiles(spark), paths)
    for layout, file_paths in paths_by_layout.items():
        require_columns(
            map(_normalize_header, layout.header),
            map(_normalize_header, column_headers.values()),
            file_paths[0],
        )
    if keep_others:
        file_headers = {
            _normalize_header(heading): heading
            for layout in paths_by_layout
            for heading in layout.header
        }
        declared_headers = set(map(_normalize_header, column_headers.values()))
        column_headers |= {
            heading: heading
            for name, heading in file_headers.items()
            if name not in declared_headers
        }
    if line_breaks:
        _check_unclosed_quotes(
            spark,
            [path for file_paths in paths_by_layout.values() for path in file_paths],
        )
    return union_by_name(
        _scan_with_layout(
            spark, file_paths, layout, column_headers, keep_broken, line_breaks
        )
        for layout, file_paths in paths_by_layout.items()
    )


def read_csv(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    keep_others: bool = False,
) -> DataFrame:
    """Read and cast the schema's columns, converting missing values to null. Malformed data fails the job.

    With ``keep_others``, any extra columns are appended as strings.
    """
    raw = scan_csv(spark, paths, schema.names, keep_others=keep_others).drop(
        FILE_PATH, FILE_TIME, FILE_OFFSET
    )
    return cast_string_columns(nullify_missing_values(raw), schema)


def _group_files_by_layout(
    files: HadoopFiles, paths: Sequence[str]
) -> dict[_CsvLayout, list[str]]:
    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        listings = dict(zip(paths, pool.map(files.data_files, paths)))
        if not paths or not all(listings.values()):
            raise FileNotFoundError(
                f"No CSV file at {[path for path in paths if not listings[path]]}"
            )
        file_paths = sorted(
            {file.path for listing in listings.values() for file in listing}
        )
        for path, layout in zip(
            file_paths, pool.map(partial(_detect_layout, files), file_paths)
        ):
            paths_by_layout[layout].append(path)
    return paths_by_layout


def _detect_layout(
    files: HadoopFiles, path: str, n_bytes: int = _HEADER_READ_BYTES
) -> _CsvLayout:
    head_bytes = files.read(path, n_bytes)
    buffer = io.StringIO(head_bytes.decode("utf-8-sig", errors="replace"), newline="")
    header = next(csv.reader(buffer), [])
    line_end = re.search(r"(\r\n|\n|\r)\Z", buffer.getvalue()[: buffer.tell()])
    if len(head_bytes) == n_bytes and not buffer.read(1):
        return _detect_layout(files, path, 8 * n_bytes)
    return _CsvLayout(tuple(header), line_end.group() if line_end else "\n")


def _normalize_header(heading: str) -> str:
    return heading.strip().lower().replace(" ", "_")


def _escape_globs(paths: Sequence[str]) -> list[str]:
    """Escape glob characters so that Spark treats the paths literally."""
    return [re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]


def _check_unclosed_quotes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Raise if a file's last unescaped quote opens a field. The CSV parser detects earlier unclosed quotes.

    A quote between two delimiters could open or close a field, so it is unclosed only if the quote count is odd.
    """
    lines = spark.read.text(_escape_globs(paths)).filter(F.col("value").contains('"'))
    quoted_lines = lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.replace("value", F.lit('""')).alias("line"),
    ).filter(F.col("line").contains('"'))
    quote_stats = quoted_lines.groupBy("path").agg(
        F.max_by("line", "place").alias("last"),
        (F.sum(F.regexp_count("line", F.lit('"'))) % 2 == 1).alias("is_odd"),
    )
    last_line = F.col("last")
    if unclosed := quote_stats.filter(
        last_line.rlike('(^|,)"[^"]*$')
        & (F.col("is_odd") | last_line.rlike('"[^",][^"]*$'))
    ).first():
        raise UnclosedQuoteError(
            f"{unclosed.path} never closes the quote in: {unclosed['last'][:200]}"
        )


def _scan_with_layout(
    spark: SparkSession,
    paths: list[str],
    layout: _CsvLayout,
    column_headers: Mapping[str, str],
    keep_broken: bool,
    line_breaks: bool,
) -> DataFrame:
    source_columns = {
        _normalize_header(heading): quoted(heading) for heading in layout.header
    }
    extra_columns = [CORRUPT_RECORD] if keep_broken else []
    records = spark.read.csv(
        _escape_globs(paths),
        schema=StructType(
            [
                StructField(name, StringType())
                for name in (*layout.header, *extra_columns)
            ]
        ),
        header=True,
        escape='"',
        unescapedQuoteHandling="RAISE_ERROR",
        multiLine=line_breaks,
        # With auto-detection, the parser would also normalize line endings inside fields.
        lineSep=layout.line_end if line_breaks else None,
        mode="PERMISSIVE" if keep_broken else "FAILFAST",
        columnNameOfCorruptRecord=CORRUPT_RECORD,
    )
    return records.selectExpr(
        *(
            f"{source_columns.get(_normalize_header(heading), 'string(NULL)')} AS {quoted(name)}"
            for name, heading in column_headers.items()
        ),
        *extra_columns,
        # The path is a URI with literal '+' characters. Escape them so url_decode does not turn them into spaces.
        f"url_decode(replace(_metadata.file_path, '+', '%2B')) AS {FILE_PATH}",
        f"_metadata.file_modification_time AS {FILE_TIME}",
        f"_metadata.file_block_start AS {FILE_OFFSET}",
    )
