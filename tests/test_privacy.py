"""Tests for consent withdrawals and the de-identified public release. All patient data and secrets are synthetic."""

from datetime import UTC, date, datetime

import pytest
from caseloom.plans.stage import Release
from caseloom.privacy.public_edition import (
    OUTCOMES,
    QUASI_IDENTIFIERS,
    _build_patient_profiles,
    deidentify_registry,
)
from caseloom.quality.reconciliation import reconcile_row_counts
from caseloom.settings import RUN_DATE
from tests.support import (
    EARLY_TIMESTAMP,
    assert_rows_equal,
    rows_to_dicts,
    records,
    rows,
    get_shuffle_columns,
    write_inputs_with_registry,
)

TABLES = {
    "core_patients": [
        {
            "record_id": "HOME_1",
            "system_patient_id": "REG_P000001",
            "upi": 7,
            "age_diagnosis": "3,5",
        },
        {"record_id": "HOME_2", "system_patient_id": "REG_P000002", "upi": 7},
        {
            "record_id": "HOME_3",
            "system_patient_id": "REG_P000003",
            "age_diagnosis": "<1",
        },
    ],
    "ose_clinical": rows_to_dicts(
        "record_id system_patient_id", ("HOME_1", "a"), ("EXT_1", "b")
    ),
    "gct_patients": [{"patient_id": "a"}, {"patient_id": "2", "old_patient_id": "1"}],
    "consent_withdrawals": [
        *[
            {
                "source_project": "ose",
                "patient_key": " a",
                "withdrawn_at": EARLY_TIMESTAMP,
            }
        ]
        * 2,
        {"source_project": "gct ", "patient_key": "1"},
        {
            "source_project": "ose",
            "patient_key": "b",
            "withdrawn_at": datetime(2025, 1, 15, 0, 0, 1, tzinfo=UTC),
        },
        {"source_project": "solid", "patient_key": "b"},
    ],
}


def test_deidentify_registry_drops_identifiers_and_is_deterministic_per_secret(
    spark, tmp_path
):
    registry = rows_to_dicts(
        "system_patient_id dx_group age_diagnosis",
        ("a", "Rare"),
        *((id_, "Bone", 7.3) for id_ in "bcd"),
    )
    inputs = write_inputs_with_registry(spark, tmp_path / "in", registry)
    first_rows, other_secret_rows, rerun_rows = (
        rows(
            deidentify_registry(
                spark, inputs, str(tmp_path), min_group_size=3, secret=secret
            ).dropna(subset="level")
        )
        for secret in ("one", "two", "one")
    )
    assert (
        first_rows == rerun_rows
        and len({row[1] for row in first_rows + other_secret_rows}) == 6
    )
    release = Release(spark, str(tmp_path), RUN_DATE)
    assert release.records("public").columns == [
        "public_id",
        *QUASI_IDENTIFIERS,
        *OUTCOMES,
    ]
    assert_rows_equal(
        release.records("public").select("public_id", "age_band"),
        [(row[1], 5) for row in rerun_rows],
    )
    assert_rows_equal(
        release.output("public_crosswalk").current().read("ids"),
        [(row[1], row[0]) for row in rerun_rows],
    )


def test_profiles_and_distinct_outcomes_use_single_shuffle(table):
    visits_df = table(
        "system_patient_id string, last_vital_status string",
        *[("a", "Alive")] * 2,
        ("a", None),
    )
    null_exprs = (
        f"string(NULL) AS {name}" for name in (*QUASI_IDENTIFIERS[:-1], *OUTCOMES[:-1])
    )
    profiles_df = _build_patient_profiles(
        visits_df.selectExpr("*", "7D AS age_diagnosis", *null_exprs)
    )
    assert len(get_shuffle_columns(profiles_df)) == 1
    assert rows(profiles_df.selectExpr("inline(outcomes)")) == [
        (None, None, "Alive"),
        (None, None, None),
    ]
