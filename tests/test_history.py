"""Tests for delivery upserts and release comparisons. All patient data is synthetic."""

import pytest
from caseloom.history.current_records import CurrentRecords, upsert_core_deliveries
from caseloom.history.release_changes import compare_registries, release_diff
from caseloom.sources.exports import Exports
from caseloom.sources.files import HadoopFiles
from caseloom.sources.outputs import VersionedOutput
from tests.support import (
    EARLY_TIMESTAMP,
    LATE_TIMESTAMP,
    SimulatedFailure,
    assert_rows_equal,
    records,
    rows,
    get_shuffle_columns,
    stop,
    write_inputs,
)


def test_upsert_is_idempotent_with_out_of_order_deliveries_and_failures(
    spark, tmp_path, monkeypatch
):
    inputs = write_inputs(
        tmp_path / "in",
        core_patients=[
            {"record_id": "a", "sex": "Male", "source_file": "v1"},
            {"record_id": None, "source_file": "v1"},
            {
                "record_id": "a",
                "sex": None,
                "source_file": "v2",
                "received_at": LATE_TIMESTAMP,
            },
        ],
    )
    current_records = CurrentRecords(
        VersionedOutput.under(spark, str(tmp_path), "core_current")
    )
    current_records.merge(
        Exports(spark, inputs).read("core_patients", source_file="v2")
    )
    columns = ["record_id", "sex", "first_received_at", "n_versions"]

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(HadoopFiles, "publish", stop)
        upsert_core_deliveries(spark, inputs, str(tmp_path))
    assert_rows_equal(
        current_records.read().select(columns), [("a", None, LATE_TIMESTAMP, 1)]
    )

    for _ in range(2):
        assert_rows_equal(
            upsert_core_deliveries(spark, inputs, str(tmp_path)).select(columns),
            [("a", None, EARLY_TIMESTAMP, 2)],
        )
    assert_rows_equal(current_records.set_aside().select("row_no"), [[2]])


def test_upsert_includes_late_arriving_rows_of_merged_delivery(spark, tmp_path):
    delivery = [{"record_id": record_id, "source_file": "v1"} for record_id in "aba"]
    for batch, n_rows in enumerate((1, 3, 3)):
        inputs = write_inputs(tmp_path / str(batch), core_patients=delivery[:n_rows])
        current_df = upsert_core_deliveries(spark, inputs, str(tmp_path))
    assert rows(current_df, "record_id", "row_no", "n_versions") == [
        ("a", 3, 2),
        ("b", 2, 1),
    ]


def test_merge_scans_export_once_for_multiple_deliveries(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    export_df = spark.range(40).mapInArrow(count_rows, "id long")
    export_df = export_df.selectExpr("id", "id % 4", "string(id % 10)", "0")
    export_df = export_df.toDF("row_no", "record_id", "source_file", "received_at")
    current_records = CurrentRecords(
        VersionedOutput.under(spark, str(tmp_path), "current")
    )
    current_records.merge(export_df, max_steps=3)
    assert rows(current_records.read(), "row_no", "n_versions") == [
        (row_no, 10) for row_no in range(36, 40)
    ]
    assert rows_read.value == 40 and current_records.output.current().number == 4


def test_compare_registries_classifies_each_change_type(table):
    def make_registry(*patients):
        schema = "source_project string, source_project_patient_id string, system_patient_id string, sex string"
        return table(schema, *(("s", *patient) for patient in patients))

    old_df = make_registry(
        ("gone", "1", "F"),
        *[("kept", "2", None)] * 2,
        ("edited", "3", "F"),
        (None, None, "F"),
    )
    new_df = make_registry(
        ("kept", "1", None),
        ("edited", "3", "F"),
        ("edited", "3", "M"),
        ("new", "4", "F"),
    )
    assert_rows_equal(
        compare_registries(old_df, new_df).drop("source_project"),
        [
            ("gone", "removed", 1, 0, "1", None, False),
            ("kept", "same", 2, 1, "2", "1", True),
            ("edited", "changed", 1, 2, "3", "3", False),
            ("new", "added", 0, 1, None, "4", False),
        ],
    )


def test_compare_registries_does_not_shuffle_payload_columns(table):
    key_schema = "source_project string, source_project_patient_id string, system_patient_id string"
    schema = f"{key_schema}, sex string, race string"
    old_df = table(
        schema,
        ("s", "a", "1", "x", None),
        ("s", "b", "2", "x", None),
        ("s", "c", "3", None, None),
    )
    new_df = table(
        schema,
        ("s", "a", "1", "x", None),
        ("s", "b", "2", None, "x"),
        ("s", "c", "3", "", None),
    )
    changes_df = compare_registries(old_df, new_df)
    assert not any(
        columns & {"sex", "race"} for columns in get_shuffle_columns(changes_df)
    )
    expected = [("a", "same"), ("b", "changed"), ("c", "changed")]
    assert rows(changes_df, "source_project_patient_id", "change_type") == expected
