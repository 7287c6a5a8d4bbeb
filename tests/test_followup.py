"""Tests for visit date parsing and follow-up gaps. All visit data is synthetic."""

from datetime import date

import pytest

from caseloom.followup.visits import followup_gaps, parse_visit_dates
from caseloom.sources.outputs import VersionedOutput
from tests.support import assert_rows_equal, rows, write_inputs


def test_unparseable_dates_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    inputs = write_inputs(
        tmp_path / "in",
        gct_visits=[{"visit_date": text} for text in ["1/2/2020", " 3/4/19", "NA"]],
    )
    output = VersionedOutput.under(spark, str(tmp_path), "visit_dates")
    with pytest.raises(Exception, match="Unreadable visit_date:  3/4/19"):
        parse_visit_dates(spark, inputs, str(tmp_path), strict=True)
    assert output.latest() is None
    assert rows(parse_visit_dates(spark, inputs, str(tmp_path)), "status") == [
        ("missing",),
        ("ok",),
        ("unreadable",),
    ]
    assert rows(output.current().read("quarantine"), "visit_date") == [(" 3/4/19",)]


def test_gaps_must_exceed_max_days_and_stay_open_only_for_living_patients(
    spark, tmp_path
):
    visit_rows = [
        ("a", "2020-01-01", "1"),
        ("a", "2020-01-11", "1"),
        ("a", "2020-01-22", None),
        ("b", "2020-01-01", "0"),
    ]
    visits = [
        {
            "kind": "followup",
            "patient_id": patient_id,
            "visit_date": visit_date,
            "death": death_code,
        }
        for patient_id, visit_date, death_code in visit_rows
    ]
    gaps_df = followup_gaps(
        spark,
        write_inputs(tmp_path, gct_visits=visits),
        run_date=date(2020, 3, 1),
        max_days=10,
    )
    assert_rows_equal(
        gaps_df,
        [
            ("a", date(2020, 1, 11), date(2020, 1, 22), 11),
            ("a", date(2020, 1, 22), None, 39),
        ],
    )
