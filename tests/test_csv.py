"""Tests for reading and writing CSV. All file contents, including malformed ones, are synthetic."""

import csv
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from caseloom.operators.columns import MissingColumnsError
from caseloom.plans.manifest import write_manifest
from caseloom.plans.stage import Release
from caseloom.quality.export_checks import check_dictionary_columns
from caseloom.settings import RUN_DATE
from caseloom.sources.csv_files import UnclosedQuoteError, read_csv, scan_csv, write_csv
from caseloom.sources.exports import Exports
from caseloom.sources.ingest import ingest_csv, land_delivery
from caseloom.sources.outputs import VersionedOutput
from tests.support import assert_rows_equal, read_csv_records, rows, write_inputs

EDGE_CASE_STRINGS = [
    " pad ",
    "007",
    "8.0",
    "Null",
    'q"q',
    '"',
    "a,b",
    "b\\",
    'b\\"',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "#x",
    "é" * 9000,
]
EVENTS_HEADER = "record_id,patient_usi,event_type,event_age_days,received_at"


def write_file(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, newline="")
    return str(path.parent)


def test_written_strings_round_trip_through_stdlib_reader(table, tmp_path):
    df = table(
        "text string, n bigint",
        *((text, 3) for text in [*EDGE_CASE_STRINGS, ""]),
        (None, None),
    )
    write_csv(df.repartition(3), str(tmp_path / "out"))
    actual = sorted(
        (record["text"], record["n"]) for record in read_csv_records(tmp_path / "out")
    )
    assert actual == sorted(
        [*((text, "3") for text in [*EDGE_CASE_STRINGS, ""]), ("NULL", "NULL")]
    )


def test_numbers_and_timestamps_round_trip(spark, table, tmp_path):
    values = [
        (2**62, 0.1 + 0.2, datetime(2023, 11, 5, hour, 30, 0, 123_456, UTC))
        for hour in (8, 9)
    ]
    df = table(
        "n bigint, x double, at timestamp",
        *values,
        *((None, x, None) for x in (float("inf"), 5e9, 1e30)),
    )
    write_csv(df, str(tmp_path / "out"))
    assert "5000000000.0" in [
        record["x"] for record in read_csv_records(tmp_path / "out")
    ]
    assert rows(read_csv(spark, [str(tmp_path / "out")], df.schema)) == rows(df)


@pytest.mark.parametrize(
    ("line_end", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_reads_externally_written_files_losslessly(spark, tmp_path, line_end, encoding):
    with open(tmp_path / "a.csv", "w", encoding=encoding, newline="") as file:
        csv_rows = [
            ("Free Text", "Unused", "row no"),
            *(
                (text, "", row_no)
                for row_no, text in enumerate([*EDGE_CASE_STRINGS, "#N/A"])
            ),
        ]
        csv.writer(file, lineterminator=line_end).writerows(csv_rows)
    loaded_df = read_csv(
        spark, [str(tmp_path)], StructType.fromDDL("row_no bigint, free_text string")
    )
    assert_rows_equal(loaded_df, enumerate([*EDGE_CASE_STRINGS, None]))


def test_column_order_can_differ_between_folders(spark, tmp_path):
    folders = [
        write_file(tmp_path / "v1/a.csv", "a,b\n1,2\n"),
        write_file(tmp_path / "v 2/a.csv", "b,a\n4,3\n"),
    ]
    loaded_df = ingest_csv(
        spark, folders, StructType.fromDDL("a int, b string"), version_column="version"
    )
    assert_rows_equal(loaded_df, [(1, "2", "v1"), (3, "4", "v 2")])


def test_headers_are_resolved_per_file(spark, tmp_path):
    file_contents = {
        "1.csv": "a,b\n1,2\n",
        "[2].csv": "B,a\r\n4,3\r\n",
        "3.csv": f"{'x' * 70_000},a,b\r,5,6",
        "4.csv": "a,b",
    }
    for name, text in file_contents.items():
        folder = write_file(tmp_path / name, text)
    schema = StructType.fromDDL("a int, b int")
    assert_rows_equal(ingest_csv(spark, [folder], schema), [(1, 2), (3, 4), (5, 6)])
    with pytest.raises(MissingColumnsError, match="5.csv lacks the columns: b"):
        ingest_csv(spark, [write_file(tmp_path / "5.csv", "a,c\n7,8\n")], schema)


@pytest.mark.parametrize("rest", ['"open\n3,x\n4,y\n', '"\n3,x', '"say ""hi""\n3,x\n'])
def test_unclosed_quote_raises(spark, tmp_path, rest):
    folder = write_file(tmp_path / "a.csv", f'n,text\n1,"closed"\n2,{rest}')
    with pytest.raises(UnclosedQuoteError, match="a.csv"):
        ingest_csv(spark, [folder], StructType.fromDDL("n int, text string"))


def test_unclosed_quote_before_another_quoted_field_raises(spark, tmp_path):
    folder = write_file(tmp_path / "a.csv", 'n,text\n1,"open\n2,x\n3,"closed"\n')
    with pytest.raises(Exception, match="Unescaped quote"):
        ingest_csv(spark, [folder], StructType.fromDDL("n int, text string"))


def test_valid_quotes_are_not_flagged_as_unclosed(spark, tmp_path):
    for index, field in enumerate(
        ['"ends in a comma,"', '"ends in a break\n"', 'a 5" slide']
    ):
        folder = write_file(tmp_path / f"{index}.csv", f"n,text\n{index},{field}\n")
    loaded_df = ingest_csv(spark, [folder], StructType.fromDDL("n int, text string"))
    assert_rows_equal(
        loaded_df, enumerate(["ends in a comma,", "ends in a break\n", 'a 5" slide'])
    )


def test_large_file_without_multiline_records_is_split_and_preserves_order(
    spark, settings, tmp_path
):
    settings({"spark.sql.files.maxPartitionBytes": "4k"})
    folder = write_file(
        tmp_path / "in/a.csv",
        "\ufeffitem_id\r\n" + "".join(f'"s,{n}"\r\n' for n in range(1, 5001)),
    )
    assert (
        scan_csv(spark, [folder], ["item_id"], line_breaks=False).rdd.getNumPartitions()
        > 10
    )
    constants = dict.fromkeys(["kind", "parent_id", "availability_pathimg"])
    landed_df = land_delivery(
        spark,
        folder,
        "specimens",
        str(tmp_path),
        constants=constants,
        line_breaks=False,
    )
    assert rows(landed_df, "row_no", "item_id") == [
        (n, f"s,{n}") for n in range(1, 5001)
    ]


def test_each_file_is_landed_once_regardless_of_arrival_order_or_path_format(
    spark, tmp_path
):
    def land_and_collect(path):
        constants = dict.fromkeys(["kind", "parent_id", "availability_pathimg"])
        return rows(
            land_delivery(spark, path, "specimens", str(tmp_path), constants=constants),
            "row_no",
            "item_id",
        )

    folder = write_file(tmp_path / "in/b.csv", "item_id\ns1\n")
    assert land_and_collect(folder) == [(1, "s1")]
    write_file(tmp_path / "in/a.csv", "item_id\ns2\n")
    for path in (folder, f"{folder}/", f"file://{folder}/../in/a.csv"):
        assert land_and_collect(path) == [(1, "s1"), (2, "s2")]


def test_missing_file_or_column_raises(spark, table, tmp_path):
    with pytest.raises(FileNotFoundError, match="rms_events"):
        Exports(spark, str(tmp_path)).read("rms_events")
    with pytest.raises(MissingColumnsError, match="event_type"):
        Exports(spark, write_file(tmp_path / "rms_events.csv", "record_id\nx\n")).read(
            "rms_events"
        )
    table("row_no int").write.parquet(str(tmp_path / "specimens.parquet"))
    with pytest.raises(MissingColumnsError, match="item_id"):
        Exports(spark, str(tmp_path)).read("specimens")


def test_malformed_records_are_quarantined_with_file_path(spark, tmp_path):
    folder = write_file(
        tmp_path / "in/a.csv", 'n,days\n1,2.5\n2,"3,5"\n3\n4,1,surplus\n5,"n/a"\n'
    )
    schema = StructType.fromDDL("n bigint, days double")
    assert_rows_equal(
        ingest_csv(spark, [folder], schema, str(tmp_path)), [(1, 2.5), (5, None)]
    )
    rejected_df = (
        VersionedOutput.under(spark, str(tmp_path), "ingested")
        .current()
        .read("rejected")
    )
    assert rows(rejected_df, "faults", "record") == [
        ("days", '{"n":"2","days":"3,5"}'),
        ("field count", "3"),
        ("field count", "4,1,surplus"),
    ]
    assert all(path.endswith("in/a.csv") for (path,) in rows(rejected_df, "file_path"))
    with pytest.raises(Exception, match="Unreadable days|Malformed"):
        read_csv(spark, [folder], schema).collect()


def test_deliveries_with_custom_headers_append_to_one_export_with_sequential_row_numbers(
    spark, tmp_path
):
    write_file(tmp_path / "samples/b.csv", "Sample,Procedure\ns1,p1\nbroken\n")
    samples_folder = write_file(
        tmp_path / "samples/a.csv", "Sample,Procedure\ns9,p1\ns5,NA\n"
    )
    procedures_folder = write_file(
        tmp_path / "procedures/a.csv", "Patient,Procedure\n007,p1\n"
    )
    for folder, kind, parent_column in [
        (samples_folder, "sample", "Procedure"),
        (procedures_folder, "procedure", "Patient"),
    ] * 2:
        header_mapping = {"item_id": kind, "parent_id": parent_column}
        constants = {"kind": kind, "availability_pathimg": None}
        land_delivery(
            spark,
            folder,
            "specimens",
            str(tmp_path / "exports"),
            header_mapping,
            constants,
        )
    landed_df = (
        Exports(spark, str(tmp_path / "exports"))
        .read("specimens")
        .filter("received_at IS NOT NULL")
    )
    expected_samples = [
        (1, "sample", "s9", "p1"),
        (2, "sample", "s5", None),
        (3, "sample", "s1", "p1"),
    ]
    assert_rows_equal(
        landed_df.select("row_no", "kind", "item_id", "parent_id"),
        [*expected_samples, (4, "procedure", "p1", "007")],
    )


def test_extra_source_column_is_reported(spark, tmp_path):
    delivery_folder = write_file(
        tmp_path / "sent/rms_events.csv",
        f"{EVENTS_HEADER},Ward No.\n,,,,,B2\n,,,,,NA\n",
    )
    report_df = check_dictionary_columns(
        spark, [delivery_folder, write_inputs(tmp_path / "rest")], "rms_events"
    )
    assert ("Ward No.", 1, False) in rows(report_df)


def test_manifest_counts_records_not_lines(spark, tmp_path):
    file_contents = {
        "specimens_v1/a.csv": 'item_id,received_at\n"two\nlines",2024-01-02T00:00:00Z\nx,2024-01-01T00:00:00Z\n',
        "specimens_v1/b.csv": "item_id,received_at\nx,2024-01-03T00:00:00Z\n",
        "specimens_v1/only header.csv": "item_id,received_at\n",
        "notes_v1/a.csv": "text\nx\n",
    }
    for name, text in file_contents.items():
        write_file(tmp_path / "in" / name, text)
    file_sizes = [
        len(text)
        for name, text in file_contents.items()
        if name.startswith("specimens")
    ]
    min_received_at, max_received_at = (
        datetime(2024, 1, day, tzinfo=UTC) for day in (1, 3)
    )
    totals_df = write_manifest(spark, str(tmp_path / "in"), str(tmp_path))
    assert_rows_equal(
        totals_df,
        [
            (
                "specimens",
                "specimens_v1",
                3,
                min_received_at,
                max_received_at,
                3,
                sum(file_sizes),
            )
        ],
    )
    files_df = (
        Release(spark, str(tmp_path), RUN_DATE)
        .output("input_manifest")
        .current()
        .read("files")
    )
    file_row_counts = [
        (Path(path).name, n_rows) for path, n_rows in rows(files_df, "path", "n_rows")
    ]
    assert file_row_counts == [("a.csv", 2), ("b.csv", 1), ("only header.csv", 0)]


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    write_csv(spark.range(250_000, numPartitions=1), str(tmp_path / "out"))
    lines_per_file = [
        path.read_text().split() for path in sorted((tmp_path / "out").glob("*.csv"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in lines_per_file] == [
        ("id", 100_000),
        ("id", 100_000),
        ("id", 50_000),
    ]
    assert [int(line) for lines in lines_per_file for line in lines[1:]] == list(
        range(250_000)
    )
