"""Test that streaming results match batch results regardless of batch boundaries, arrival order and failures."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from caseloom.definitions import load_definition, build_standalone_sql
from caseloom.plans.solid import SOLID
from caseloom.sources.files import HadoopFiles
from caseloom.sources.outputs import VersionedOutput
from caseloom.streaming.images import count_arriving_images, match_images_to_samples
from caseloom.streaming.inbox import run_stream
from caseloom.streaming.progress import read_inbox
from caseloom.streaming.records import assign_arriving_ids, monitor_codes
from caseloom.streaming.visits import pass_visits_once, track_vital_status
from tests.messy import generate_messy_tables
from tests.support import (
    EARLY_TIMESTAMP,
    LATE_TIMESTAMP,
    assert_matches_sql,
    assert_rows_equal,
    rows,
    stop,
    write_table,
)

MESSY_TABLES = generate_messy_tables(seed=1)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that adds a file to an export's inbox and returns the inbox as a streaming DataFrame."""

    def add_file(export, table_rows):
        inbox = tmp_path / export
        write_table(inbox / f"{len(list(inbox.glob('*')))}.parquet", export, table_rows)
        return read_inbox(spark, str(inbox), export, files_per_batch=1)

    return add_file


@pytest.fixture
def replay(deliver, tmp_path, monkeypatch):
    """Run a job on three batches, injecting one failure just before a commit and another just after one."""
    original_publish = HadoopFiles.publish

    def run_with_failures(job, export, batches):
        for batch, failing_publish in zip(
            batches, [stop, lambda *args: stop(original_publish(*args))]
        ):
            stream_df = deliver(export, batch)
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(HadoopFiles, "publish", failing_publish)
                job(stream_df, output_folder=str(tmp_path))
        return job(deliver(export, batches[2]), output_folder=str(tmp_path))

    return run_with_failures


def split_into_three_batches(export):
    return [MESSY_TABLES[export][start::3] for start in range(3)]


def test_visit_is_emitted_once_in_first_batch_containing_it(spark, replay, tmp_path):
    original, reformatted = (
        {"visit_id": 1, "visit_date": visit_date}
        for visit_date in ("2020-01-02", "1/2/2020")
    )
    duplicate = original | {"received_at": LATE_TIMESTAMP, "site": "NA"}
    batches = [
        [original, original],
        [duplicate, reformatted],
        [reformatted, {"visit_id": 2}],
    ]
    deduplicated_df = replay(pass_visits_once, "gct_visits", batches)
    assert rows(deduplicated_df, "visit_id", "visit_date") == [
        (1, "1/2/2020"),
        (1, "2020-01-02"),
        (2, None),
    ]
    versions = VersionedOutput.under(
        spark, str(tmp_path), "distinct_visits"
    ).newest_first()
    assert [version.read("visits").count() for version in versions] == [1, 1, 1]


def test_vital_status_is_independent_of_arrival_order(
    spark, replay, messy_folder, tmp_path
):
    statuses_df = replay(
        track_vital_status, "gct_visits", split_into_three_batches("gct_visits")
    )
    assert_matches_sql(
        statuses_df, load_definition("latest_vital_status"), messy_folder
    )
    invalid_followups_sql = """-- uses: dated_visits
        SELECT * EXCLUDE (visit_time) FROM dated_visits
        WHERE kind = 'followup' AND (patient_id IS NULL OR visit_time IS NULL)"""
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "unusable_followups")),
        build_standalone_sql(invalid_followups_sql),
        messy_folder,
    )


def test_images_are_counted_exactly_once(replay):
    def make_slide(source_name, owner_id, scanned_at=None):
        return {
            "source_name": source_name,
            "owner_id": owner_id,
            "scanned_at": scanned_at,
        }

    batches = [
        [make_slide("rms", "a", LATE_TIMESTAMP), make_slide("pdx", "a ")],
        [make_slide("rms", " a", EARLY_TIMESTAMP)],
        [make_slide("pdx", "NA")],
    ]
    counts_df = replay(count_arriving_images, "path_images", batches)
    assert_rows_equal(
        counts_df,
        [
            ("rms", "a", 2, EARLY_TIMESTAMP, LATE_TIMESTAMP),
            ("pdx", "a ", 1, None, None),
        ],
    )


def test_patient_ids_are_stable_across_batches(table, replay):
    keys = [["b", None, "a"], ["a", "c"], ["b", "d"]]
    batches = [
        [{"row_no": 10 * n + i, "peds_id": key} for i, key in enumerate(keys[n])]
        for n in range(3)
    ]
    job = partial(
        assign_arriving_ids,
        source=SOLID,
        core=table("system_patient_id string", ["REG_P999998"]),
    )
    expected_ids = {
        "b": "REG_P999999",
        "a": "REG_P1000000",
        "c": "REG_P1000001",
        "d": "REG_P1000002",
        None: None,
    }
    expected = [
        (row["row_no"], row["peds_id"], expected_ids[row["peds_id"]])
        for batch in batches
        for row in batch
    ]
    assert_rows_equal(replay(job, "solid_clinical", batches), expected)


def test_late_rows_are_counted_by_received_date(replay):
    batches = [
        [{"sex": "Male"}],
        [{"sex": "NA", "received_at": LATE_TIMESTAMP}],
        [{"sex": "Male "}],
    ]
    report_df = replay(
        partial(monitor_codes, codebook={"sex": ["Male"], "upi": []}),
        "core_patients",
        batches,
    )
    assert_rows_equal(
        report_df,
        [
            (EARLY_TIMESTAMP.date(), "sex", 2, 0, 1),
            (LATE_TIMESTAMP.date(), "sex", 1, 1, 0),
        ],
    )


def test_unmatched_slides_are_buffered_and_join_every_matching_sample_row(
    spark, deliver, tmp_path
):
    def run_batch(slides, samples, received_at):
        images = [
            {
                "row_no": row_no,
                "source_name": "pdx",
                "owner_id": key,
                "received_at": received_at,
            }
            for row_no, key in slides
        ]
        specimens = [
            {
                "row_no": row_no,
                "kind": "sample",
                "item_id": key,
                "received_at": received_at,
            }
            for row_no, key in samples
        ]
        pairs_df = match_images_to_samples(
            deliver("path_images", images),
            deliver("specimens", specimens),
            str(tmp_path),
        )
        unmatched_df = (
            VersionedOutput.under(spark, str(tmp_path), "image_samples")
            .current()
            .read("waiting")
        )
        return rows(pairs_df, "image_row", "sample_row", "image_first"), rows(
            unmatched_df, "image_row"
        )

    assert run_batch(
        [(1, "a"), (2, "b"), (3, None)], [(1, "a"), (2, "NA")], EARLY_TIMESTAMP
    ) == ([(1, 1, False)], [(2,), (3,)])
    assert run_batch([(4, "a")], [(3, "b"), (4, "a")], LATE_TIMESTAMP) == (
        [(1, 1, False), (1, 4, True), (2, 3, True), (4, 1, False), (4, 4, False)],
        [(3,)],
    )


def test_image_matching_emits_pairs_exactly_once_across_restarts(
    spark, deliver, replay, tmp_path
):
    sample_batches = iter([[("a", 1)], [("b", 2)], [("a", 3)]])

    def job(images_df, output_folder):
        samples = [
            {"row_no": row_no, "kind": "sample", "item_id": key}
            for key, row_no in next(sample_batches)
        ]
        return match_images_to_samples(
            images_df, deliver("specimens", samples), output_folder
        )

    slides = [
        {"row_no": row_no, "source_name": "pdx", "owner_id": key}
        for row_no, key in enumerate("abc" * 3)
    ]
    slide_batches = [slides[:3], slides[3:6], slides[6:]]
    pairs_df = replay(job, "path_images", slide_batches)
    expected = [
        *((image_row, sample_row) for image_row in (0, 3, 6) for sample_row in (1, 3)),
        (1, 2),
        (4, 2),
        (7, 2),
    ]
    assert_rows_equal(pairs_df.select("image_row", "sample_row"), expected)
    unmatched_df = (
        VersionedOutput.under(spark, str(tmp_path), "image_samples")
        .current()
        .read("waiting")
    )
    assert rows(unmatched_df, "image_row") == [(2,), (5,), (8,)]


def test_run_stream_processes_inbox_by_stream_name(
    spark, deliver, messy_folder, tmp_path
):
    for _ in range(2):
        deliver("gct_visits", [{"visit_id": 1}])
    assert (
        run_stream(
            spark, messy_folder, "distinct_visits", str(tmp_path), str(tmp_path / "out")
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="no stream named"):
        run_stream(spark, messy_folder, "unknown", str(tmp_path), str(tmp_path / "out"))
