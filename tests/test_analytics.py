"""Tests for statistical estimates and cohort extracts. All patient data is synthetic."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from caseloom.analytics.cohorts import approx_age_quantiles
from caseloom.analytics.extracts import cohort_image_list
from caseloom.analytics.hazards import survival_hazard_model
from caseloom.analytics.survival import overall_survival_curves
from caseloom.imaging.listings import approx_imaged_owners
from caseloom.quality.quarantine import quarantine_invalid_records
from caseloom.sources.exports import Exports
from caseloom.sources.outputs import VersionedOutput
from tests.messy import TIMESTAMPS
from tests.support import (
    assert_rows_equal,
    records,
    rows,
    write_inputs,
    write_inputs_with_registry,
)


def test_survival_curve_matches_worked_example(spark, tmp_path):
    repeated_patient_rows = [("c", 1, "Dead"), ("c", 2, "Alive"), ("c", 2, "Dead")]
    outcomes = [
        ("a", 1, "Dead"),
        ("b", 1, "Alive"),
        *repeated_patient_rows,
        ("d", 3, "Dead"),
    ]
    registry = [
        {
            "system_patient_id": patient_id,
            "age_diagnosis": 1.1,
            "age_last_followup": 1.1 + years,
            "last_vital_status": status,
        }
        for patient_id, years, status in outcomes
    ]
    curve_df = overall_survival_curves(
        spark, write_inputs_with_registry(spark, tmp_path, registry)
    )
    assert_rows_equal(
        curve_df,
        [
            (None, 10, 4, 1, 1, 0.75),
            (None, 20, 2, 1, 0, 0.375),
            (None, 30, 1, 1, 0, 0.0),
        ],
    )


def make_bone_patient(index, has_metastasis, is_male, age, survival_years, died):
    return {
        "system_patient_id": f"p{index}",
        "disease_at_diagnosis": "Yes" if has_metastasis else "No",
        "gender": "Male" if is_male else "Female",
        "age_diagnosis_days": 365.0 * age,
        "survival_time_days": 365.0 * survival_years,
        "vital_status": "Dead" if died else "Alive",
    }


@pytest.mark.parametrize("separable", [False, True])
def test_hazard_coefficients_maximise_penalised_likelihood(spark, tmp_path, separable):
    rng = random.Random(0)
    patients = []
    for _ in range(150):
        has_metastasis = rng.random() < 0.3
        died = has_metastasis if separable else rng.random() < 0.6
        is_male, age, survival_years = (
            rng.random() < 0.5,
            rng.randrange(100),
            rng.randrange(3 if has_metastasis else 9),
        )
        patients.append((has_metastasis, is_male, age, survival_years, died))
    superseded_rows = [
        make_bone_patient(index, True, True, 1, 1, True) for index in range(20)
    ]
    invalid_rows = [
        make_bone_patient(0, True, True, 119, 5, True),
        {"system_patient_id": "p1"},
    ]
    export_rows = [
        *superseded_rows,
        *(make_bone_patient(index, *patient) for index, patient in enumerate(patients)),
        *invalid_rows,
    ]
    inputs = write_inputs(tmp_path, ose_clinical=export_rows)
    fit_by_term = {
        row["term"]: row for row in records(survival_hazard_model(spark, inputs))
    }

    patient_matrix = np.array(patients, dtype=float)
    covariates, survival_years, death_indices = (
        patient_matrix[:, :3],
        patient_matrix[:, 3],
        np.flatnonzero(patient_matrix[:, 4]),
    )

    def penalised_log_likelihood(coefficients):
        risk_scores = covariates @ coefficients
        return (
            sum(
                risk_scores[i]
                - np.log(np.exp(risk_scores[survival_years >= survival_years[i]]).sum())
                for i in death_indices
            )
            - (coefficients**2).sum() / 2
        )

    fitted_coefficients = np.array(
        [fit_by_term[term]["coefficient"] for term in ("metastasis", "male", "age")]
    )
    for step in np.eye(3) * 1e-6:
        assert (
            abs(
                penalised_log_likelihood(fitted_coefficients + step)
                - penalised_log_likelihood(fitted_coefficients - step)
            )
            / 2e-6
            < 1e-5
        )
    assert fit_by_term["age"]["hazard_ratio"] == pytest.approx(
        math.exp(fitted_coefficients[2])
    )
    assert (fit_by_term["age"]["n_patients"], fit_by_term["age"]["n_deaths"]) == (
        150,
        len(death_indices),
    )


@pytest.mark.parametrize("n_patients", [0, 3])
def test_hazard_coefficients_are_zero_without_deaths(spark, tmp_path, n_patients):
    export_rows = [
        make_bone_patient(index, True, False, index, 2, False)
        for index in range(n_patients)
    ]
    fit_df = survival_hazard_model(
        spark, write_inputs(tmp_path, ose_clinical=export_rows)
    )
    assert_rows_equal(
        fit_df,
        [(term, 0.0, 1.0, n_patients, 0) for term in ("metastasis", "male", "age")],
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(0)
    ages_by_group = {
        "large": sorted(rng.expovariate(0.1) - 1 for _ in range(60_000)),
        None: [3.0, 3.0, 999.0],
    }
    registry = [
        {"dx_group": group, "age_diagnosis": age}
        for group, values in ages_by_group.items()
        for age in values
    ]
    quantiles = rows(
        approx_age_quantiles(
            spark,
            write_inputs_with_registry(
                spark, tmp_path, [*registry, {"dx_group": "empty"}]
            ),
        )
    )
    assert len(quantiles) == 2 * 5
    for group, column, percentile, n_values, age in quantiles:
        values, rank_tolerance = ages_by_group[group], 0.001 * n_values + 1
        assert (column, n_values) == ("age_diagnosis", len(values)) and age in values
        assert (
            bisect_left(values, age) + 1 - rank_tolerance
            <= n_values * percentile / 100
            <= bisect_right(values, age) + rank_tolerance
        )


def test_approx_owner_counts_deduplicate_across_months(spark, tmp_path):
    rng = random.Random(0)
    owners = [
        *(f"o{index}" for index in range(30_000)),
        *[" o1", "  ", None, "NA"] * 100,
    ]
    images = [
        {
            "source_name": rng.choice(["pdx", "rms", "NA"]),
            "owner_id": owner,
            "received_at": rng.choice(TIMESTAMPS),
        }
        for owner in rng.choices(owners, k=90_000)
    ]
    inputs = write_inputs(tmp_path, path_images=images)
    owners_by_group = defaultdict(list)
    for row in records(
        Exports(spark, inputs)
        .read("path_images")
        .dropna(subset=["source_name", "owner_id"])
    ):
        source = row["source_name"]
        month = f"{row['received_at']:%Y-%m}"
        for rollup_key in [(source, month), (source, None), (None, None)]:
            owners_by_group[rollup_key].append((source, row["owner_id"].strip()))
    estimates = rows(approx_imaged_owners(spark, inputs))
    assert len(estimates) == len(owners_by_group)
    for source, month, n_images, estimate in estimates:
        assert n_images == len(owners_by_group[source, month])
        assert estimate == pytest.approx(
            len(set(owners_by_group[source, month])), rel=0.05
        )


def test_cohort_extract_stores_filtered_records_and_lists_their_images(spark, tmp_path):
    registry = [
        {
            "system_patient_id": patient_id,
            "source_project": "core",
            "source_project_patient_id": patient_id,
            "sex": sex,
        }
        for patient_id, sex in [("a", "Female"), ("b", "Female"), ("c", "Male")]
    ]
    slides = [
        {"source_name": "core", "owner_id": owner, "source_filename": "s.svs"}
        for owner in ("a ", "a", "c")
    ]
    inputs = write_inputs_with_registry(
        spark, tmp_path / "in", registry, path_images=slides
    )
    assert_rows_equal(
        cohort_image_list(spark, inputs, str(tmp_path), "sex = 'Female'"),
        [("core", "a", "s.svs", None)],
    )
    cohort_df = (
        VersionedOutput.under(spark, str(tmp_path), "extract").current().read("records")
    )
    assert rows(cohort_df, "system_patient_id") == [("a",), ("b",)]
