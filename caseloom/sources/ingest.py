"""Ingest CSV deliveries into typed tables.

Missing values become null, and all other text is preserved exactly. Records with the wrong number of
fields or an unparseable value are quarantined in the ``rejected`` table, along with their file path.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from caseloom.functions.coding import concat_matching_names
from caseloom.functions.parsing import parse_as
from caseloom.functions.text import parent_folder, quoted
from caseloom.operators.columns import (
    conform_to_schema,
    nullify_missing_values,
    with_constants,
)
from caseloom.operators.ordering import number_rows
from caseloom.sources.csv_files import (
    CORRUPT_RECORD,
    FILE_OFFSET,
    FILE_PATH,
    FILE_TIME,
    scan_csv,
)
from caseloom.sources.exports import LANDED_ROWS
from caseloom.sources.files import HadoopFiles
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import INPUT_SCHEMAS, select_fields
from caseloom.sources.workspace import create_literal_df, checkpoint_to_parquet

_LANDED_FILES = "files"


def _parse_and_quarantine(
    text: DataFrame, schema: StructType, version: OutputVersion
) -> DataFrame:
    """Parse the files once, quarantine invalid records in ``version`` and return the valid, typed records."""
    typed_columns = {
        field.name: parse_as(field.name, field.dataType)
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    parse_failures = {
        name: F.isnotnull(quoted(name)) & value.isNull()
        for name, value in typed_columns.items()
    }
    errors = F.when(F.isnotnull(CORRUPT_RECORD), "field count").otherwise(
        concat_matching_names(parse_failures)
    )
    raw_record = F.coalesce(
        CORRUPT_RECORD, F.to_json(F.struct(*map(quoted, schema.names)))
    )
    is_valid = F.col("_faults") == ""
    validated = nullify_missing_values(text).withColumn("_faults", errors)
    parsed = checkpoint_to_parquet(
        validated.withColumns(
            {**typed_columns, "_record": F.when(~is_valid, raw_record)}
        )
    )
    rejected = parsed.filter(~is_valid).select(FILE_PATH, "_faults", "_record")
    version.write("rejected", rejected.toDF("file_path", "faults", "record"))
    return parsed.filter(is_valid)


def ingest_csv(
    spark: SparkSession,
    folders: Sequence[str],
    schema: StructType,
    output_folder: str | None = None,
    version_column: str | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Load folders of CSV files with a declared schema, write the table and return it.

    If given, ``version_column`` holds the name of each record's source folder. Pass ``line_breaks=False``
    if there are no multiline fields, so that large files can be split across tasks.
    """
    raw = scan_csv(
        spark, folders, schema.names, keep_broken=True, line_breaks=line_breaks
    )
    lineage_columns = (
        [parent_folder(FILE_PATH).alias(version_column)] if version_column else []
    )
    with VersionedOutput.under(spark, output_folder, "ingested").new_version(
        inputs=list(folders)
    ) as version:
        records = _parse_and_quarantine(raw, schema, version)
        return version.write(
            "rows", records.select(*map(quoted, schema.names), *lineage_columns)
        )


def land_delivery(
    spark: SparkSession,
    input_folder: str,
    export: str,
    output_folder: str,
    headings: Mapping[str, str] | None = None,
    constants: Mapping[str, str | None] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Append a CSV file or folder in a source-specific layout to a stored export, and return the full export.

    ``headings`` maps column names to the source's headers where they differ. ``constants`` fills columns
    missing from the files, such as the ``kind`` of a specimen file. ``row_no`` continues the export's
    numbering, ordered by file name and record position, and ``received_at`` is the file's modification time.
    Pass ``line_breaks=False`` if there are no multiline fields, so that large files can be split across tasks.

    The output folder can then be used as an input folder. The job is idempotent: each file is ingested once,
    however its path is specified, so it can be rerun on a growing folder. A file whose size or modification
    time has changed is treated as a new delivery.
    """
    constants, output = constants or {}, VersionedOutput.under(
        spark, output_folder, export
    )
    if not (input_files := HadoopFiles(spark).data_files(input_folder)):
        raise FileNotFoundError(f"No CSV file at {input_folder}")
    previous_version, new_files = output.latest(), create_literal_df(
        spark, input_files, "path string, size bigint, modified bigint"
    )
    if previous_version:
        new_files = new_files.subtract(output.read_all(_LANDED_FILES))
    if paths := [file.path for file in new_files.collect()]:
        source_columns = [
            name
            for name in INPUT_SCHEMAS[export].names
            if name not in ("row_no", "received_at", *constants)
        ]
        raw = scan_csv(
            spark,
            paths,
            source_columns,
            keep_broken=True,
            headings=headings,
            line_breaks=line_breaks,
        )
        # Each task reads its file split from the start, so this ID follows record order even after a retry.
        raw = raw.withColumn("_position", F.monotonically_increasing_id())
        row_offset = previous_version.facts["last_row_no"] if previous_version else 0
        with output.new_version(input=input_folder) as version:
            records = _parse_and_quarantine(
                raw, select_fields(INPUT_SCHEMAS[export], *source_columns), version
            )
            rows = with_constants(
                number_rows(records, "row_no", [FILE_PATH, FILE_OFFSET, "_position"]),
                **constants,
            )
            rows = rows.withColumns(
                {
                    "row_no": F.col("row_no") + row_offset,
                    "received_at": F.col(FILE_TIME),
                }
            )
            version.facts["last_row_no"] = (
                row_offset
                + version.write(
                    LANDED_ROWS, conform_to_schema(rows, INPUT_SCHEMAS[export])
                ).count()
            )
            version.write(_LANDED_FILES, new_files)
    return output.read_all(LANDED_ROWS)
