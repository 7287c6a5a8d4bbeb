"""Tests for pipeline stages and releases. All patient data is synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from caseloom.plans.core import prepare_core
from caseloom.plans.gct import gct_records, harmonize_gct
from caseloom.plans.ose import harmonize_ose
from caseloom.plans.solid import harmonize_solid
from caseloom.plans.stage import RECORDS_TABLE, Release
from caseloom.settings import RUN_DATE
from caseloom.sources.csv_files import write_csv
from caseloom.sources.exports import Exports
from caseloom.sources.schemas import REGISTRY_SCHEMA
from tests.support import assert_rows_equal, read_csv_records, rows, write_inputs


def test_stage_output_includes_csv_findings_and_input_paths(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        ose_clinical=[
            {"record_id": "HOME_1", "gender": "M", "age_enrollment_days": 3650.0},
            {"gender": "?"},
        ],
        map_rules=[
            {
                "sheet": "ose",
                "source_var": "gender",
                "source_value": "M",
                "dest_value": "Male",
            },
            {"sheet": "codebook", "dest_var": "sex", "dest_value": "Male"},
        ],
        data_dictionary=[
            {
                "target_table": "registry",
                "variable_name": "record_id",
                "is_nullable": "No",
            }
        ],
    )
    harmonize_ose(spark, inputs, str(tmp_path), date(2030, 2, 3))
    stage = Release(spark, str(tmp_path), date(2030, 2, 3)).output("ose").current()

    assert Path(stage.path).parent.parent.name == "20300203_registry_output"
    columns = ["record_id", "sex", "age_diagnosis", "n_pathimg", "data_version"]
    assert [
        [record[name] for name in columns]
        for record in read_csv_records(stage.csv_path(RECORDS_TABLE))
    ] == [
        ["HOME_1", "Male", "10.0", "1", "reg_v20300203"],
        ["NULL", "?", "NULL", "0", "reg_v20300203"],
    ]
    assert_rows_equal(
        stage.read("findings"),
        [("codebook", "sex", "?", 1), ("required", "record_id", None, 1)],
    )
    assert stage.facts["inputs"]["ose_clinical"] == f"{inputs}/ose_clinical.parquet"


def test_unparseable_values_are_reported_with_source_rows(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        gct_patients=[{"patient_id": "007", "age_at_diagnosis_year": "3,5"}],
        gct_visits=[
            {"kind": "followup", "patient_id": "007", "visit_date": raw_date}
            for raw_date in ("3/4/19", "NA")
        ],
    )
    assert harmonize_gct(spark, inputs, str(tmp_path)).count() == 2
    report_df = (
        Release(spark, str(tmp_path), RUN_DATE)
        .output("gct")
        .current()
        .read("unreadable")
    )
    assert rows(report_df, "input_name", "bad_value") == [
        ("gct_patients", "3,5"),
        ("gct_visits", "3/4/19"),
    ]
    assert all(
        '"patient_id":"007"' in row_json for (row_json,) in rows(report_df, "row")
    )


def test_vital_status_mapping_can_be_overridden(spark, tmp_path):
    visits = [{"kind": "followup", "patient_id": "1", "death": "0"}]
    exports = Exports(
        spark,
        write_inputs(tmp_path, gct_patients=[{"patient_id": "1"}], gct_visits=visits),
    )
    assert rows(
        gct_records(exports, vital_status={"0": "Alive"}), "last_vital_status"
    ) == [("Alive",)]


def test_prepare_core_reports_added_columns(spark, tmp_path):
    dictionary_rows = [
        {"target_table": "registry", "variable_name": name}
        for name in REGISTRY_SCHEMA.names
    ]
    prepare_core(
        spark,
        write_inputs(tmp_path / "in", data_dictionary=dictionary_rows),
        str(tmp_path),
    )
    assert_rows_equal(
        Release(spark, str(tmp_path), RUN_DATE)
        .output("core")
        .current()
        .read("added_columns"),
        [["dx_vocab"]],
    )


def test_new_attempt_ignores_previously_completed_stages(spark, tmp_path):
    release = Release(spark, str(tmp_path), RUN_DATE)
    with release.new_stage("ose", inputs={}):
        pass
    release.begin_attempt(resume=True)
    assert release.finished("ose")
    release.begin_attempt(resume=False)
    release.begin_attempt(resume=True)
    assert not release.finished("ose")
