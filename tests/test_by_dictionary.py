"""Tests for tables defined by mapping sheets and the data dictionary. All patient data is synthetic."""

from caseloom.curation.previews import preview_rule_changes
from caseloom.identity.person_numbers import look_up_person_numbers
from caseloom.plans.by_dictionary import (
    build_biobank_table,
    harmonize_by_sheet,
    harmonize_export,
)
from caseloom.plans.core import prepare_core
from caseloom.plans.solid import solid_records
from caseloom.plans.stage import Release
from caseloom.quality.export_checks import check_dictionary_columns
from caseloom.settings import RUN_DATE
from caseloom.sources import metadata
from caseloom.sources.exports import Exports
from tests.support import (
    assert_rows_equal,
    dictionary,
    rows_to_dicts,
    rows,
    sheet,
    write_inputs,
)


def test_unknown_export_is_harmonized_from_metadata_alone(spark, tmp_path):
    inputs = write_inputs(
        tmp_path,
        map_rules=[
            *sheet("eye", ("Geschl.", "w", "sex", "Female"), ("n", None, "n_visits")),
            *sheet("codebook", (None, None, "sex", "Female")),
        ],
        data_dictionary=dictionary(
            "clinic",
            ("n_visits", "Integer"),
            ("sex", "Code"),
            ("ward", None, "No"),
            ("sex", "Float"),
        ),
    )
    (tmp_path / "eye.csv").write_text("row_no,Geschl.,n,note\n5,w,3.0,x\n6,d,2.5,y\n")
    harmonized_df = harmonize_export(
        spark, inputs, "eye", "eye", "clinic", str(tmp_path)
    )
    assert (
        harmonized_df.schema.simpleString()
        == "struct<source_row:bigint,n_visits:bigint,sex:string,ward:string>"
    )
    assert_rows_equal(harmonized_df, [(5, 3, "Female", None), (6, None, "d", None)])
    version = (
        Release(spark, str(tmp_path), RUN_DATE).output("clinic_from_eye").current()
    )
    assert rows(
        version.read("unreadable"), "source_row", "column_name", "bad_value"
    ) == [(6, "n_visits", "2.5")]
    assert_rows_equal(
        version.read("findings"),
        [
            *(
                ("added", "ward", None, None),
                ("unlisted", "row_no", None, None),
                ("unlisted", "note", None, None),
            ),
            *(
                ("codebook", "sex", 6, "d"),
                ("required", "ward", 5, None),
                ("required", "ward", 6, None),
            ),
        ],
    )


def test_later_rule_takes_precedence_in_rename_conflicts(spark, tmp_path):
    renames = [
        ("ethnicity", "x", "race", "y"),
        ("gender", "M", "sex", "Male"),
        ("gender", "F", "race", "Female"),
    ]
    inputs = write_inputs(
        tmp_path,
        ose_clinical=[
            {"gender": "M", "race": "own", "ethnicity": "x", "survival_time_days": 1.25}
        ],
        rms_clinical=[{"cohort": "trial", "race": " own "}, {"cohort": "other"}],
        map_rules=sheet("ose", *renames, ("survival_time_days", None, "days")),
        data_dictionary=dictionary("registry", ("race", "Code"), ("days", "Float")),
    )
    assert_rows_equal(
        harmonize_by_sheet(spark, inputs),
        [
            *(
                ("ose", 1, "race", 1, "gender", "Male", None),
                ("ose", 1, "days", 2, "survival_time_days", None, 1.25),
            ),
            *(
                ("trial", 1, "race", 1, "race", " own ", None),
                ("trial", 1, "days", 2, None, None, None),
            ),
        ],
    )


def test_biobank_table_keeps_all_rows_and_reports_violations(spark, tmp_path):
    items = [
        ("a", "r1", "Yes"),
        ("a", None, "yes"),
        ("NA", "r2", None),
        ("NULL", "r2", None),
        ("a ", "r3", None),
    ]
    specimens = rows_to_dicts(
        "kind item_id parent_id availability_pathimg",
        *(("biospecimen", *item) for item in items),
    )
    columns = [
        ("record_id",),
        ("item_id", "String", "Yes", "Primary"),
        ("availability_pathimg",),
        ("storage",),
    ]
    inputs = write_inputs(
        tmp_path / "in",
        specimens=[*specimens, {"kind": "sample", "item_id": "a "}],
        map_rules=sheet("codebook", (None, None, "availability_pathimg", "Yes")),
        data_dictionary=[
            *dictionary("biobank", *columns),
            *dictionary("registry", ("record_id", "String", "No")),
        ],
    )
    assert_rows_equal(
        build_biobank_table(spark, inputs, str(tmp_path)),
        [
            *(
                ("unlisted", name, None, None)
                for name in ("row_no", "kind", "received_at")
            ),
            *(("added", "storage", None, None), ("required", "record_id", 2, None)),
            ("codebook", "availability_pathimg", 2, "yes"),
            *(("key", None, row_no, None) for row_no in (1, 2, 3, 4)),
        ],
    )
    biobank_df = Release(spark, str(tmp_path), RUN_DATE).records(
        "biobank_from_specimens"
    )
    assert biobank_df.columns == [
        "source_row",
        "record_id",
        "item_id",
        "availability_pathimg",
        "storage",
    ]
    assert_rows_equal(
        biobank_df.select("source_row", "record_id"),
        [(1, "r1"), (2, None), (3, "r2"), (4, "r2"), (5, "r3")],
    )
    unlisted_columns = rows(
        check_dictionary_columns(spark, inputs, "specimens", "biobank"), "column_name"
    )
    assert unlisted_columns == [
        ("kind",),
        ("parent_id",),
        ("received_at",),
        ("row_no",),
    ]


def test_lookup_sheet_can_exceed_metadata_row_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(metadata, "MAX_METADATA_ROWS", 2)
    histology_rules = sheet(
        "solid_histology",
        *((None, f"h{index % 5}", None, f"g{index}") for index in range(10)),
    )
    inputs = write_inputs(
        tmp_path,
        solid_clinical=[{"histology": "h1"}, {"histology": "h7"}],
        map_rules=histology_rules,
    )
    assert_rows_equal(
        solid_records(Exports(spark, inputs)).select("source_row", "dx_group"),
        [(1, "g6"), (2, None)],
    )


def test_person_number_lookup_uses_last_row_even_if_null(spark, tmp_path):
    lookup = [("a", 1), ("a", 2), ("a", 1), ("b", 3), ("b", None), (None, 4)]
    inputs = write_inputs(
        tmp_path,
        core_patients=[
            {"record_id": record_id, "upi": upi} for record_id, upi in lookup
        ],
        ose_clinical=[{"record_id": record_id} for record_id in ("a", "A", None)],
        rms_clinical=[{"record_id": "b"}],
    )
    assert_rows_equal(
        look_up_person_numbers(spark, inputs),
        [
            ("ose", 1, "a", 1, 3, 2),
            ("ose", 2, "A", None, None, 0),
            ("ose", 3, None, None, None, 0),
            ("rms", 1, "b", None, 5, 1),
        ],
    )


def test_rule_preview_counts_patients_and_flags_newly_invalid_values(spark, tmp_path):
    mapping_rules = sheet(
        "ose", ("gender", "M", "sex", "Male"), ("gender", "m", "sex", "Male")
    )
    codebook_rules = sheet(
        "codebook", *((None, None, "sex", value) for value in ("Male", "Female"))
    )
    source_rows = [
        ("a", "M"),
        ("a", "m"),
        ("b", "m"),
        ("b", "m"),
        ("c", "Female "),
        (None, "m"),
    ]
    inputs = write_inputs(
        tmp_path / "in",
        ose_clinical=[
            {"system_patient_id": patient_id, "gender": code}
            for patient_id, code in source_rows
        ],
        map_rules=[*mapping_rules, *codebook_rules],
    )
    assert_rows_equal(
        preview_rule_changes(
            spark,
            inputs,
            write_inputs(
                tmp_path / "proposal", map_rules=[mapping_rules[0], codebook_rules[0]]
            ),
        ),
        [
            ("ose", "sex", "Male", 2, 1, 1, 0, True, True),
            ("ose", "sex", "m", 0, 2, 0, 2, False, False),
            ("ose", "sex", "Female", 1, 1, 0, 0, True, False),
        ],
    )
    assert preview_rule_changes(spark, inputs).isEmpty()
