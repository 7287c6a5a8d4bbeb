from datetime import date

import pytest

from caseloom import cli
from tests.support import read_csv_records, write_inputs


def test_options_are_parsed_using_job_parameter_types():
    def parse_command(command):
        return cli.build_parser().parse_args(command.split())

    args = parse_command(
        "followup_gaps --input-folder a b --run-date 2030-01-02 --max-days 90"
    )
    assert (args.input_folder, args.run_date, args.max_days) == (
        ["a", "b"],
        date(2030, 1, 2),
        90,
    )
    assert parse_command(
        "first_event_incidence --input-folder a --horizons 2 4"
    ).horizons == [2, 4]
    assert parse_command("parse_visit_dates --input-folder a --strict").strict
    with pytest.raises(SystemExit):
        parse_command("merge_release --input-folder a")


def test_job_runs_and_saves_result_as_csv(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    inputs = write_inputs(tmp_path / "in", core_patients=[{"record_id": "X"}] * 2)
    output_folder = str(tmp_path / "out")
    cli.main(
        [
            "suffix_repeated_record_ids",
            "--input-folder",
            inputs,
            "--suffix",
            "#",
            "--save-csv",
            output_folder,
        ]
    )
    assert sorted(
        record["new_record_id"] for record in read_csv_records(output_folder)
    ) == ["X", "X#2"]
