"""Tests against hand-calculated results, independent of the SQL definitions. All patient data is synthetic."""

from caseloom.analytics.survival import first_event_incidence
from caseloom.plans.pdx import harmonize_pdx
from caseloom.plans.rms import harmonize_rms
from caseloom.quality.registry_checks import check_shared_records, check_small_cells
from tests.support import (
    assert_rows_equal,
    dictionary,
    rows_to_dicts,
    sheet,
    write_inputs,
    write_inputs_with_registry,
)


def codebook(column, *values):
    return sheet("codebook", *((None, None, column, value) for value in values))


def test_harmonize_rms_cohorts(spark, tmp_path):
    common_fields = {
        "age_at_enrollment_days": 3011.25,
        "age_at_diagnosis": 730.0,
        "event_type": "1",
        "metastasis_status": "1",
    }
    clinical_rows = rows_to_dicts(
        "cohort record_id patient_usi patient_histology age_at_death",
        ("trial", "t", "T", "mixed", 0.0),
        ("pooled", "p1", "P1", None),
        ("pooled", "p2", "P2", "unlisted"),
        ("pooled", "p3", " P1"),
        ("Trial", "x", "X"),
    )
    inputs = write_inputs(
        tmp_path,
        rms_clinical=[row | common_fields for row in clinical_rows],
        rms_events=rows_to_dicts(
            "record_id patient_usi event_type",
            ("p1", "P1 ", "1"),
            *[("p2", "P2", "1")] * 2,
        ),
        path_images=rows_to_dicts(
            "source_name owner_id",
            ("rms", " T"),
            ("rms", "T"),
            ("pdx", "P2"),
            ("rms", " P1"),
        ),
        map_rules=[
            *sheet(
                "trial",
                ("event_type", "1", None, "Relapse"),
                ("metastasis_status", "1", None, "No"),
            ),
            *sheet(
                "pooled",
                ("event_type", "1", None, "Relapse"),
                ("event_type", "1", None, "Death"),
            ),
            *sheet(
                "rms_histology",
                (None, "mixed", None, "A"),
                (None, "mixed", None, "B"),
                (None, None, None, "N"),
            ),
        ],
    )
    output_columns = "record_id age_diagnosis first_event_type metastasis_diagnosis last_vital_status dx_code pathimg n_pathimg"
    assert_rows_equal(
        harmonize_rms(spark, inputs).select(output_columns.split()),
        [
            ("t", 8.2, "Relapse", "No", "Dead", "A", "Yes", 2),
            ("t", 8.2, "Relapse", "No", "Dead", "B", "Yes", 2),
            ("p1", 2.0, "Death", "1", "Alive", "N", "Yes", 1),
            ("p2", 2.0, "Event, NOS", "1", "Alive", None, "No", 0),
            ("p3", 2.0, None, "1", "Alive", "N", "No", 0),
        ],
    )


def test_harmonize_pdx_patients(spark, tmp_path):
    diagnosis_outline = [
        ("legend", "Legend"),
        ("osteoma", "Bone "),
        ("chondroma", None),
        ("healthy", " Normal tissue/no tumor"),
    ]
    inputs = write_inputs(
        tmp_path,
        pdx_patients=rows_to_dicts(
            "patient_id diagnosis_final",
            ("a", "chondroma"),
            ("b", "healthy"),
            ("c", "legend"),
            (None, "osteoma"),
        ),
        specimens=rows_to_dicts(
            "kind item_id parent_id",
            *(
                ("procedure", "p1", "a"),
                ("procedure", "p2", None),
                ("biospecimen", "p1", "c"),
            ),
            *(
                ("sample", "s1", "p1"),
                ("sample", "s1", "p1"),
                ("sample", "s2", "p1"),
                ("sample", "s3", "p2"),
            ),
        ),
        path_images=rows_to_dicts(
            "source_name owner_id",
            *[("pdx", "s1")] * 3,
            ("pdx", "s2"),
            ("pdx", "s3"),
            ("core", "s2"),
        ),
        map_rules=sheet(
            "dx_outline",
            *((None, diagnosis, None, group) for diagnosis, group in diagnosis_outline),
        ),
    )
    assert_rows_equal(
        harmonize_pdx(spark, inputs).select(
            "source_row", "record_id", "dx_group", "pathimg", "n_pathimg"
        ),
        [
            (1, "REG_PDX_a", "Bone", "Yes", 3 * 2 + 1),
            (3, "REG_PDX_c", None, "No", 0),
            (4, None, "Bone", "No", 0),
        ],
    )


def test_first_event_incidence_with_competing_risks(spark, tmp_path):
    """Of five patients, one relapses at year 1 and one is censored at year 2.

    Of the three still at risk, one dies and one relapses at year 4.
    """
    events = [
        ("a", "Relapse", 1),
        ("a", "Death", 2),
        ("b", "Event-free", 2),
        ("c", "Death", 4),
        ("d", "Relapse", 4),
    ]
    events += [("e", "Death", 11), ("f", "illegal", 1), ("g", "Death", -1)]
    clinical_rows = rows_to_dicts(
        "system_patient_id first_event time_first_event_days age_diagnosis_days disease_at_diagnosis",
        *(
            (patient_id, event_type, 365.0 * years, 3650.0, "No")
            for patient_id, event_type, years in events
        ),
    )
    rules = codebook("first_event_type", "Relapse", "Death", "Event-free")
    year_four_increment = 4 / 5 / 3
    assert_rows_equal(
        first_event_incidence(
            spark, write_inputs(tmp_path, ose_clinical=clinical_rows, map_rules=rules)
        ),
        [
            *(("No", "Relapse", years, 1, 1 / 5) for years in (1, 3)),
            *(
                ("No", "Relapse", years, 2, 1 / 5 + year_four_increment)
                for years in (5, 10)
            ),
            *(("No", "Death", years, 0, 0.0) for years in (1, 3)),
            *(("No", "Death", years, 1, year_four_increment) for years in (5, 10)),
        ],
    )


def test_placeholder_age_is_not_flagged_as_conflict(spark, tmp_path):
    ages = [
        ("placeholder", 9.0, 99_999 / 365),
        ("negative", 9.0, -1.0),
        ("close", 9.0, 9.9),
        ("apart", 9.0, 12.0),
    ]
    registry_rows = rows_to_dicts(
        "record_id source_project age_diagnosis",
        *(
            (record_id, source, age)
            for record_id, *source_ages in ages
            for source, age in zip(("core", "ose"), source_ages)
        ),
    )
    inputs = write_inputs_with_registry(spark, tmp_path, registry_rows)
    assert_rows_equal(
        check_shared_records(spark, inputs), [("apart", "core,ose", "age_diagnosis")]
    )


def test_small_cell_check_groups_codes_case_insensitively(spark, tmp_path):
    sexes = [*["Male"] * 4, "MALE", "Female", "female", "M"]
    registry_rows = rows_to_dicts(
        "system_patient_id sex", *((f"P{i}", sex) for i, sex in enumerate(sexes))
    )
    inputs = write_inputs_with_registry(
        spark, tmp_path, registry_rows, map_rules=codebook("sex", "Male", "Female")
    )
    small_cells_df = check_small_cells(spark, inputs).select(
        "sex", "miscoded", "n_patients"
    )
    assert_rows_equal(small_cells_df, [("Female", "", 2), ("M", "sex", 1)])
