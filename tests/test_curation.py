"""Tests for mapping suggestions, draft mappings and predictions. All diagnoses and misspellings are synthetic."""

import string
from collections import Counter

import pytest

from caseloom.curation.drafting import draft_source_mapping
from caseloom.curation.dx_classifier import predict_dx_group
from caseloom.curation.imputation import impute_diagnosis_age
from caseloom.curation.sheets import recode_core_by_rules
from caseloom.curation.suggestions import (
    suggest_diagnosis_mappings,
    ungrouped_donor_diagnoses,
)
from caseloom.plans.solid import HISTOLOGY_SHEET
from caseloom.sources.exports import Exports
from caseloom.sources.outputs import VersionedOutput
from tests.brute_force import edit_distance
from tests.support import LATE_TIMESTAMP, assert_rows_equal, records, rows, write_inputs

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.mark.parametrize("folder", ["messy_folder", "sample_folder"])
def test_suggestions_match_brute_force_search(spark, request, folder):
    exports = Exports(spark, request.getfixturevalue(folder))
    group_by_histology = exports.rules.lookup(HISTOLOGY_SHEET)

    def find_closest_match(text):
        normalized = {
            name: name.strip().translate(ASCII_LOWERCASE_TABLE)
            for name in [text, *group_by_histology]
            if name is not None
        }
        candidates = [
            name
            for name in normalized
            if name != text and abs(len(normalized[name]) - len(normalized[text])) <= 3
        ]
        distance, name = min(
            (
                (edit_distance(normalized[text], normalized[name]), name)
                for name in candidates
            ),
            default=(4, None),
        )
        return (
            (name, distance, group_by_histology[name])
            if distance <= 3
            else (None, None, None)
        )

    histology_counts = Counter(
        row["histology"] for row in records(exports.read("solid_clinical"))
    )
    expected = [
        (text, n, *find_closest_match(text))
        for text, n in histology_counts.items()
        if text is not None and text not in group_by_histology
    ]
    assert_rows_equal(suggest_diagnosis_mappings(spark, exports.folders), expected)


def test_edit_distance_counts_code_points(spark, tmp_path):
    histology_rules = [
        {"sheet": HISTOLOGY_SHEET, "source_value": "ab标d", "dest_value": "G"}
    ]
    expected_distances = {"ab本d": 1, "\U0001f52cb标dé": 2, "AB标D ": 0, "wxyz": None}
    inputs = write_inputs(
        tmp_path,
        map_rules=histology_rules,
        solid_clinical=[{"histology": text} for text in expected_distances],
    )
    assert (
        dict(rows(suggest_diagnosis_mappings(spark, inputs), "histology", "distance"))
        == expected_distances
    )


def test_recode_sheet_is_configurable(spark, tmp_path):
    rule = {
        "sheet": "fixes",
        "source_var": "race",
        "source_value": "R1",
        "dest_value": "White",
    }
    inputs = write_inputs(tmp_path, map_rules=[rule], core_patients=[{"race": "R1"}])
    assert rows(
        recode_core_by_rules(spark, inputs, sheet="fixes"), "race", "n_changed"
    ) == [("White", 1)]


def test_draft_recovers_held_out_mapping(spark, sample_folder):
    draft = records(draft_source_mapping(spark, sample_folder))
    assert {
        row["source_var"]: row["dest_var"]
        for row in draft
        if row["source_value"] is None
    } == {
        "peds_id": "source_project_patient_id",
        "sex": "sex",
        "race": "race",
        "ethnicity": "ethnicity",
        "vital_status": "last_vital_status",
        "age_primary_diagnosis": "age_diagnosis",
        "histology": "dx_group",
        "stage_at_dx": "metastasis_diagnosis",
    }
    expected_values = {
        "White or Caucasian": "White",
        "non-hispanic": "Not Hispanic or Latino",
        "Hispanic": "Hispanic or Latino",
        "Localized": "No",
        "Metastatic": "Yes",
        "Null": None,
    }
    assert {
        row["source_value"]: row["dest_value"]
        for row in draft
        if row["source_value"] in expected_values
    } == expected_values
    group_by_histology = Exports(spark, sample_folder).rules.lookup(HISTOLOGY_SHEET)
    is_correct = [
        row["dest_value"] == group_by_histology[row["source_value"]]
        for row in draft
        if row["source_value"] in group_by_histology
    ]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


@pytest.mark.parametrize(
    "export, expected",
    [
        (
            "pdx_patients",
            {
                "age_diagnosis_year": "age_diagnosis",
                "diagnosis_final": "dx_group",
                "sex": "sex",
            },
        ),
        (
            "gct_patients",
            {
                "gender": "sex",
                "patient_id": "source_project_patient_id",
                "old_patient_id": None,
            },
        ),
    ],
)
def test_draft_covers_all_columns_and_values_with_unique_targets(
    spark, sample_folder, export, expected
):
    draft = records(draft_source_mapping(spark, sample_folder, export))
    column_mapping = {
        row["source_var"]: row["dest_var"]
        for row in draft
        if row["source_value"] is None
    }
    assert expected.items() <= column_mapping.items()
    assert max(Counter(filter(None, column_mapping.values())).values()) == 1
    source_rows = records(
        Exports(spark, sample_folder).read(export).drop("row_no", "received_at")
    )
    column_value_pairs = {
        (name, str(value))
        for row in source_rows
        for name, value in row.items()
        if value is not None
    }
    column_value_pairs |= {(name, None) for name in source_rows[0]}
    assert Counter(
        (row["source_var"], row["source_value"]) for row in draft
    ) == Counter(column_value_pairs)


def test_draft_lists_each_code_once_and_proposes_only_codebook_values(
    spark, messy_folder
):
    draft = records(draft_source_mapping(spark, messy_folder))
    exports = Exports(spark, messy_folder)
    sex_codes = [row["source_value"] for row in draft if row["source_var"] == "sex"]
    assert Counter(sex_codes) == Counter(
        {row["sex"] for row in records(exports.read("solid_clinical"))} | {None}
    )
    assert all(
        row["dest_value"] in exports.rules.codebook[row["dest_var"]]
        for row in draft
        if row["dest_value"]
    )


def test_held_out_accuracy_exceeds_exact_lookup_baseline(
    spark, sample_folder, tmp_path
):
    predictions = records(predict_dx_group(spark, sample_folder, str(tmp_path)))
    is_correct = [
        row["label"] == row["predicted"]
        for row in predictions
        if row["label"] is not None
    ]
    (report,) = records(
        VersionedOutput.under(spark, str(tmp_path), "dx_model")
        .current()
        .read("accuracy")
    )
    assert report["accuracy"] == pytest.approx(sum(is_correct) / len(is_correct))
    assert report["accuracy"] > max(0.95, report["baseline_accuracy"])
    assert all(0 <= row["confidence"] <= 1 for row in predictions)


def test_classifies_unseen_spellings_by_text_and_ignores_labels_after_cutoff(
    spark, tmp_path
):
    training_rows = [{"dx_name": "osteoma", "dx_group": "Bone "}] * 3 + [
        {"dx_name": "lipid cyst", "dx_group": "Fat"}
    ]
    expected = {
        " LIPID CYST": "Fat",
        "lipd cist": "Fat",
        "z" * 5000 + " lipid": "Fat",
        "???": "Bone",
        " ": "Bone",
    }
    held_out_rows = [
        {"dx_name": name, "dx_group": "Other", "received_at": LATE_TIMESTAMP}
        for name in expected
    ]
    predictions_df = predict_dx_group(
        spark,
        write_inputs(
            tmp_path, core_patients=[*training_rows, *held_out_rows, {"dx_group": "x"}]
        ),
    )
    assert_rows_equal(predictions_df.select("dx_name", "predicted"), expected.items())


def test_nothing_is_predicted_or_imputed_without_training_rows(spark, tmp_path):
    inputs = write_inputs(
        tmp_path, core_patients=[{"dx_name": "osteoma", "age_first_visit": "3"}]
    )
    assert_rows_equal(
        predict_dx_group(spark, inputs), [(1, "osteoma", None, None, None)]
    )
    assert_rows_equal(
        impute_diagnosis_age(spark, inputs), [(1, None, 3.0, "none", None, None)]
    )


def test_misspelled_no_tumor_donor_diagnosis_is_flagged(spark, tmp_path):
    outline_entries = [
        ("(legend)", "(heading)"),
        ("osteoma", "Bone"),
        ("healthy tissue", "Normal tissue/no tumor "),
    ]
    outline_rules = [
        {"sheet": "dx_outline", "source_value": name, "dest_value": group}
        for name, group in outline_entries
    ]
    raw_diagnoses = [
        "osteoma",
        "ostoma",
        "Helthy tissue",
        "Helthy tissue",
        "something else",
        None,
    ]
    inputs = write_inputs(
        tmp_path,
        map_rules=outline_rules,
        pdx_patients=[{"diagnosis_final": text} for text in raw_diagnoses],
    )
    assert_rows_equal(
        ungrouped_donor_diagnoses(spark, inputs),
        [
            ("ostoma", 1, "osteoma", 1, "Bone", False),
            ("Helthy tissue", 2, "healthy tissue", 1, "Normal tissue/no tumor", True),
            ("something else", 1, None, None, None, False),
        ],
    )
