"""Tests for patient ID assignment and record linkage. All patient data is synthetic."""

import random
from collections import Counter, defaultdict

import pytest

from caseloom.identity.crosswalk import Crosswalk, carry_ids_across_releases
from caseloom.identity.linkage import IDENTIFIER_COLUMNS, link_patient_records
from caseloom.identity.matching import (
    AGE_COLUMNS,
    CODE_COLUMNS,
    _build_block_matches,
    probabilistic_patient_linkage,
)
from caseloom.sources.exports import Exports
from caseloom.sources.files import HadoopFiles
from caseloom.sources.outputs import VersionedOutput
from tests.brute_force import merge_overlapping_groups
from tests.support import (
    LATE_TIMESTAMP,
    SimulatedFailure,
    assert_rows_equal,
    records,
    rows,
    get_shuffle_columns,
    stop,
    write_inputs,
    write_inputs_with_registry,
)


def test_permanent_ids_are_stable_across_failures_reruns_and_inserts(
    spark, tmp_path, monkeypatch
):
    ose_rows = [
        {"system_patient_id": "late", "received_at": LATE_TIMESTAMP},
        {"system_patient_id": "a"},
        {},
    ]
    inputs = write_inputs(
        tmp_path / "in", ose_clinical=ose_rows, solid_clinical=[{"peds_id": "a"}]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(HadoopFiles, "publish", stop)
        carry_ids_across_releases(spark, inputs, str(tmp_path))
    expected = [
        ("ose", "a", "REG_P000001", 1),
        ("solid", "a", "REG_P000002", 1),
        ("ose", "late", "REG_P000003", 2),
    ]
    for _ in range(2):
        assert_rows_equal(
            carry_ids_across_releases(spark, inputs, str(tmp_path)), expected
        )

    amended_inputs = write_inputs(
        tmp_path / "amended", ose_clinical=[{"system_patient_id": "first"}, *ose_rows]
    )
    assert_rows_equal(
        carry_ids_across_releases(spark, amended_inputs, str(tmp_path)),
        [*expected, ("ose", "first", "REG_P000004", 2)],
    )


@pytest.mark.parametrize("folder", ["messy_folder", "sample_folder"])
def test_link_patient_records_matches_brute_force_reference(spark, request, folder):
    exports = Exports(spark, request.getfixturevalue(folder))
    records_by_identifier = defaultdict(set)
    tables_by_record = defaultdict(set)
    for table_name, columns in IDENTIFIER_COLUMNS.items():
        for row in records(exports.read(table_name).dropna(subset="record_id")):
            tables_by_record[row["record_id"]].add(table_name)
            for column in columns:
                if row[column] is not None:
                    records_by_identifier[table_name, column, row[column]].add(
                        row["record_id"]
                    )
    linked_groups = merge_overlapping_groups(
        group for group in records_by_identifier.values() if len(group) > 1
    )
    clusters = linked_groups + [
        {record_id} for record_id in set(tables_by_record).difference(*linked_groups)
    ]
    assert_rows_equal(
        link_patient_records(spark, exports.folders),
        [
            (
                record_id,
                min(cluster),
                len(cluster),
                len(set().union(*(tables_by_record[member] for member in cluster))),
            )
            for cluster in clusters
            for record_id in cluster
        ],
    )


def test_crosswalk_lookup_limits_folders_scanned_and_pushes_down_key_filter(
    spark, table, tmp_path
):
    crosswalk = Crosswalk(
        VersionedOutput.under(spark, str(tmp_path), "ids"), compact_every=3
    )
    for batch in range(1, 9):
        batch_df = table(
            "source_project string, source_project_patient_id string, source_rank int, row_no int",
            *(("s", f"p{number}", 0, number) for number in (1, batch)),
        )
        with crosswalk.output.new_version() as version:
            ids_df = crosswalk.extend(version, batch_df, batch)
        assert set(rows(ids_df, "system_patient_id")) == {
            ("REG_P000001",),
            (f"REG_P{batch:06d}",),
        }
        assert (
            len(
                {
                    path.rpartition("/")[0]
                    for path in crosswalk.table.look_up(batch_df).inputFiles()
                }
            )
            <= 3
        )
    plan = (
        crosswalk.table.look_up(batch_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "PushedFilters: [In(lookup_hash" in plan
    assert crosswalk.read().count() == 8


def make_registry_with_duplicates(n_unrelated):
    """Build a synthetic registry in which patients 0 to 299 appear in both the core and ose sources.

    The first 100 duplicate pairs each share a record ID. Patients with negative numbers all have
    identical attributes, which makes their matches ambiguous.
    """
    rng = random.Random(0)

    def generate_attributes():
        diagnosis_age_tenths = rng.randrange(200)
        return {
            "age_diagnosis": diagnosis_age_tenths / 10,
            "age_first_event": (diagnosis_age_tenths + rng.randrange(30)) / 10,
            "age_last_followup": (diagnosis_age_tenths + rng.randrange(30, 90)) / 10,
            **{
                name: rng.choice("ab")
                for name in ("sex", "race", "metastasis_diagnosis", "last_vital_status")
            },
            **dict.fromkeys(["ethnicity", "dx_group", "first_event_type"], "c"),
        }

    def make_patient(source, number, attributes, record_id=None):
        patient_id = f"{source}{number}"
        return attributes | {
            "source_project": source,
            "system_patient_id": patient_id,
            "record_id": record_id or patient_id,
        }

    duplicates = [generate_attributes() for _ in range(300)]
    errors = [{}, {"race": "wrong"}, {"age_first_event": None}]
    unrelated_numbers = range(300, 300 + n_unrelated)
    registry = [
        make_patient(source, number, generate_attributes())
        for source in ("core", "ose", "rms")
        for number in unrelated_numbers
    ]
    for number, attributes in enumerate(duplicates):
        record_id = f"shared{number}" if number < 100 else None
        rounded_up = (
            {"age_last_followup": attributes["age_last_followup"] + 0.1}
            if number % 4 == 0
            else {}
        )
        noisy_attributes = attributes | (
            errors[number % 3] if number % 4 else rounded_up | errors[2]
        )
        registry += [
            make_patient("core", number, attributes, record_id),
            make_patient("ose", number, noisy_attributes, record_id),
        ]
    ambiguous_attributes = generate_attributes()
    registry += [
        make_patient(source, number, ambiguous_attributes)
        for source in ("core", "ose")
        for number in range(-600, 0)
    ]
    return registry


def test_probabilistic_linkage_links_duplicates_and_flags_ambiguous_matches(
    spark, tmp_path
):
    inputs = write_inputs_with_registry(
        spark, tmp_path / "in", make_registry_with_duplicates(600)
    )
    result_df = probabilistic_patient_linkage(spark, inputs, str(tmp_path))
    links_df = result_df.filter("status = 'linked' AND source_project < other_source")
    linked_pairs = set(rows(links_df, "system_patient_id", "partner_id"))
    expected_pairs = {(f"core{number}", f"ose{number}") for number in range(100, 300)}
    assert len(linked_pairs & expected_pairs) >= 0.95 * len(expected_pairs)
    assert len(linked_pairs & expected_pairs) >= 0.9 * len(linked_pairs)
    (recall,) = records(
        VersionedOutput.under(spark, str(tmp_path), "probable_links")
        .current()
        .read("recall")
    )
    assert recall["n_proven"] == 200 and recall["n_found"] >= 190

    ambiguous_df = result_df.filter(
        "system_patient_id LIKE '%-%' AND other_source != 'rms'"
    )
    ((outcome, n_rows),) = Counter(
        rows(ambiguous_df, "status", "partner_id", "n_candidates", "group_id")
    ).items()
    assert (*outcome[:3], n_rows) == ("ambiguous", None, 600, 1200)


def test_probabilistic_linkage_meets_recall_threshold_on_larger_registry(
    spark, tmp_path
):
    result_df = probabilistic_patient_linkage(
        spark,
        write_inputs_with_registry(
            spark, tmp_path, make_registry_with_duplicates(6000)
        ),
    )
    results_by_patient = {
        row["system_patient_id"]: row
        for row in records(result_df.filter("other_source = 'ose'"))
    }
    duplicate_results = [results_by_patient[f"core{number}"] for number in range(300)]
    assert sum(
        result["partner_id"] == f"ose{number}"
        for number, result in enumerate(duplicate_results)
    ) >= 0.7 * len(duplicate_results)


def test_block_matching_uses_single_shuffle(table):
    schema = "is_decoy boolean, source_project string, profile string, n_patients long"
    profiles_df = table(
        schema, (False, "core", "a", 1), (False, "ose", "b", 2), (False, "ose", "c", 3)
    )
    column_exprs = [
        *(f"70 AS {name}" for name in AGE_COLUMNS),
        *(f"string(NULL) AS {name}" for name in CODE_COLUMNS),
    ]
    matches_df = _build_block_matches(profiles_df.selectExpr("*", *column_exprs))
    assert [
        columns >= {"profile", "block"} for columns in get_shuffle_columns(matches_df)
    ] == [True]
    expected = [("b", "core", "a", 1), ("c", "core", "a", 1), ("a", "ose", None, 5)]
    assert (
        rows(matches_df, "profile", "other_source", "sole", "n_candidates") == expected
    )
