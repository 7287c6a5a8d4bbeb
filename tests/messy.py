"""Generate input tables with frequent data quality issues. All patients and values are synthetic.

Values are sampled from small pools, so colliding, duplicate and missing keys are far more common than in real
exports, and mapping rules conflict with each other.
"""

import random
from datetime import UTC, datetime, timedelta

from caseloom.sources.schemas import (
    AGE_COLUMNS,
    EXPORT_SCHEMAS,
    INSTANT,
    REAL,
    REGISTRY_SCHEMA,
    WHOLE,
)

EDGE_CASE_STRINGS = [
    None,
    "",
    "NA",
    "NULL",
    "Null",
    " ",
    " NA ",
    "NULL ",
    'a,"b"',
    "c\\",
    "d\r\ne",
    "é",
    "\U0001f52c",
    "ｚ",
]
KEYS = [
    *(f"K{number}" for number in range(30)),
    "k1",
    " K2",
    "K3\xa0",
    "007",
    "7",
    "HOME_1",
    "HOME-2",
    "K1_Dx2",
]
IDS = [
    *(f"REG_P{number:06d}" for number in (1, 2, 3, 7, 8, 999_999, 1_000_000)),
    "REG_P3",
    " REG_P20\t",
    "reg_p5",
]
NUMERIC_STRINGS = [
    "8.25",
    "8.35",
    "0",
    "-0.01",
    " 3 ",
    "1e1",
    ".5",
    "14.",
    "+2",
    "30",
    "120",
    "121",
    "3,5",
    "<1",
    "Infinity",
]
DAYS = [
    None,
    float("nan"),
    0.0,
    -10.0,
    -365.0,
    380.0,
    15.5,
    1000.0,
    3011.25,
    5000.0,
    99999.0,
]
DATE_STRINGS = [
    *(
        "2015-01-01",
        "1/1/2015",
        "2016-12-31",
        "2017-01-01",
        "2014-12-14",
        "2014-12-13",
        " 2020-02-29 23:59:59",
    ),
    *(
        "2021-03-14 02:30:00",
        "11/7/2021 01:30:00",
        "2023-01-15",
        "2023-01-16",
        "0001-01-01",
        "1582-10-10",
    ),
    *(
        "9999-12-31",
        "0000-01-01",
        "2019-02-30",
        "3/4/19",
        "2019-1-5",
        "2020-01-01 24:00:00",
        "2020-01-01 10:00:60",
    ),
]
TIMESTAMPS = [
    datetime(2023, 1, 31, 23, 59, 59, 999_999, UTC),
    datetime(2023, 11, 5, 8, 30, tzinfo=UTC),
    datetime(2023, 11, 5, 9, 30, tzinfo=UTC),
    datetime(2024, 7, 1, tzinfo=UTC) - timedelta(microseconds=1),
    datetime(2024, 7, 1, tzinfo=UTC),
]

SEXES = ["Male", "Female", "M", "male", "Male "]
VITAL_STATUSES = ["Alive", "Dead", "Alive", "Dead", "living", " Dead", "Unknown"]
EVENTS = ["Event-free", "Death", "Recurrence", "died"]
FLAGS = ["Yes", "No", "Yes", "No", "Yes ", "M1"]
RACES_AND_ETHNICITIES = [
    "White",
    "White or Caucasian",
    "Hispanic",
    "non-hispanic",
    "Patient refused",
]
DIAGNOSIS_GROUPS = ["Bone", "Bone", "Muscle", "Bone ", "Normal tissue/no tumor "]
DIAGNOSES = [
    "osteoma",
    "Osteoma ",
    "osteomé",
    "ostoma",
    "myoma",
    "myomas",
    "\U0001f52cmyoma",
    "x" * 3000,
]

VALUES_BY_COLUMN = {
    **dict.fromkeys(["sex", "gender"], SEXES),
    **dict.fromkeys(["race", "ethnicity"], RACES_AND_ETHNICITIES),
    **dict.fromkeys(["vital_status", "last_vital_status"], VITAL_STATUSES),
    **dict.fromkeys(["first_event", "event_type", "first_event_type"], EVENTS),
    **dict.fromkeys(
        ["disease_at_diagnosis", "metastasis_status", "metastasis_at_diagnosis"], FLAGS
    ),
    **dict.fromkeys(["metastasis_diagnosis", "availability_pathimg"], FLAGS),
    **dict.fromkeys(
        ["patient_histology", "diagnosis_final", "histology", "dx_name"], DIAGNOSES
    ),
    **dict.fromkeys(
        ["age_at_diagnosis_year", "age_primary_diagnosis", *AGE_COLUMNS],
        NUMERIC_STRINGS,
    ),
    "dx_group": DIAGNOSIS_GROUPS,
    "stage_at_dx": ["Localized", "Metastatic", "Regional"],
    "visit_date": DATE_STRINGS,
    "death": ["0", "1", "1", "2"],
    "batch_label": [None] * 12 + ["tray 1", " tray 2"],
    "system_patient_id": [*IDS, *[None] * 8, "REG_P1234567890123456"],
}

# Value pools for non-nullable columns.
VALUES_BY_TABLE_COLUMN = {
    ("rms_clinical", "cohort"): ["trial", "pooled", "trial", "pooled", "Trial", "NA"],
    ("gct_patients", "patient_id"): [*KEYS, "NA"],
    ("gct_visits", "kind"): ["diagnosis", "followup", "followup", "followup", "other"],
    ("core_patients", "source_file"): ["in/v1/a.csv", "in/v2 /a.csv", "a.csv", "NA"],
    ("specimens", "kind"): ["procedure", "sample", "biospecimen", "NA"],
    ("specimens", "item_id"): [*KEYS, "NA", "NA"],
    ("path_images", "source_name"): [
        "pdx",
        "core",
        "rms",
        "pdx",
        "core",
        "rms",
        "other",
        "NA",
    ],
}


def generate_messy_tables(seed: int, n_rows: int = 200) -> dict[str, list[dict]]:
    """Generate all input tables from the given random seed."""
    rng = random.Random(seed)
    tables = {name: _generate_export(rng, name, n_rows) for name in EXPORT_SCHEMAS}
    tables |= {
        "map_rules": _generate_rules(rng),
        "data_dictionary": _generate_data_dictionary(rng),
    }
    for rows in tables.values():
        row_numbers = rng.sample(
            [*range(-5, 2 * len(rows)), *range(2**40, 2**40 + len(rows))], len(rows)
        )
        rows[:] = [
            row | {"row_no": row_number} for row, row_number in zip(rows, row_numbers)
        ]
    return tables


def _random_text(rng: random.Random, pool: list) -> str | None:
    return rng.choice(EDGE_CASE_STRINGS if rng.random() < 0.15 else pool)


def _generate_export(rng: random.Random, table_name: str, n_rows: int) -> list[dict]:
    def generate_value(field):
        if (table_name, field.name) in VALUES_BY_TABLE_COLUMN:
            return rng.choice(VALUES_BY_TABLE_COLUMN[table_name, field.name])
        if field.dataType == INSTANT:
            return rng.choice(
                TIMESTAMPS if field.name == "received_at" else [None, *TIMESTAMPS]
            )
        if field.dataType == WHOLE:
            return rng.choice(
                [None, 2**40, *range(40)] if field.name == "upi" else range(40)
            )
        return (
            rng.choice(DAYS)
            if field.dataType == REAL
            else _random_text(rng, VALUES_BY_COLUMN.get(field.name, KEYS))
        )

    rows = [
        {field.name: generate_value(field) for field in EXPORT_SCHEMAS[table_name]}
        for _ in range(n_rows)
    ]
    return rows + rng.choices(rows, k=n_rows // 10)


def _generate_rules(rng: random.Random) -> list[dict]:
    column_mappings = {
        "ose": {
            "gender": "sex",
            "vital_status": "last_vital_status",
            "first_event": "first_event_type",
        },
        "trial": {
            "event_type": "first_event_type",
            "metastasis_status": "metastasis_diagnosis",
            "sex": "sex",
        },
        "pooled": {
            "event_type": "first_event_type",
            "metastasis_status": None,
            "age_at_event": "x",
        },
        "core": {
            "sex": "sex",
            "record_id": "record_id",
            "upi": "upi",
            "absent": "sex",
            None: "sex",
        },
        "gender": {"gender": "sex"},
        "rms_histology": {"patient_histology": "dx_code"},
        "solid_histology": {"histology": "dx_group"},
        "dx_outline": {"diagnosis_final": "dx_group", "dx_name": "batch_label"},
        "codebook": {
            name: name
            for name in (
                "sex",
                "first_event_type",
                "last_vital_status",
                "dx_group",
                "upi",
                None,
            )
        },
    }
    rules = [
        {
            "sheet": sheet,
            "source_var": source,
            "source_value": _random_text(rng, VALUES_BY_COLUMN.get(source, KEYS)),
            "dest_var": target,
            "dest_value": _random_text(rng, VALUES_BY_COLUMN.get(target, KEYS)),
            "dest_label": _random_text(rng, DIAGNOSES),
        }
        for sheet, columns in column_mappings.items()
        for source, target in columns.items()
        for _ in range(2 if sheet == "ose" else 5)
    ]
    candidate_columns = [*EXPORT_SCHEMAS["rms_clinical"].names, "absent", "SEX", None]
    column_list_rules = [
        {"sheet": sheet, "source_var": name}
        for sheet in ("trial_columns", "pooled_columns")
        for name in rng.choices(candidate_columns, k=12)
    ]
    return [*rules, *column_list_rules, {"sheet": "codebook", "dest_var": "dx_vocab"}]


def _generate_data_dictionary(rng: random.Random) -> list[dict]:
    return [
        {
            "target_table": rng.choice(["registry", "registry", "registry", "biobank"]),
            "variable_name": name,
            "data_type": rng.choice(["String", "Code", "Float", "Integer", None]),
            "is_nullable": rng.choice(["Yes"] * 5 + ["No", "no", None]),
            "display_filter": rng.choice(["Yes", "No", None]),
        }
        for name in rng.choices(
            [*REGISTRY_SCHEMA.names, "remarks", "absent", "NA"], k=50
        )
    ]
