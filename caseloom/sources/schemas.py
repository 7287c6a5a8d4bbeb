"""Declared schemas for the source exports, curated metadata and registry."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
WHOLE = LongType()
REAL = DoubleType()
INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


EXPORT_SCHEMAS = {
    "ose_clinical": _build_schema(
        row_no=WHOLE,
        record_id=TEXT,
        system_patient_id=TEXT,
        gender=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        first_event=TEXT,
        vital_status=TEXT,
        disease_at_diagnosis=TEXT,
        age_diagnosis_days=REAL,
        age_enrollment_days=REAL,
        time_first_event_days=REAL,
        survival_time_days=REAL,
        data_source=TEXT,
        received_at=INSTANT,
    ),
    "rms_clinical": _build_schema(
        row_no=WHOLE,
        cohort=TEXT,
        record_id=TEXT,
        patient_usi=TEXT,
        sex=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        event_type=TEXT,
        metastasis_status=TEXT,
        patient_histology=TEXT,
        age_at_enrollment_days=REAL,
        age_at_diagnosis=REAL,
        age_at_event=REAL,
        age_at_follow_up=REAL,
        age_at_death=REAL,
        received_at=INSTANT,
    ),
    "rms_events": _build_schema(
        record_id=TEXT,
        patient_usi=TEXT,
        event_type=TEXT,
        event_age_days=REAL,
        received_at=INSTANT,
    ),
    "pdx_patients": _build_schema(
        row_no=WHOLE,
        patient_id=TEXT,
        sex=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        age_diagnosis_year=REAL,
        diagnosis_final=TEXT,
        metastasis_at_diagnosis=TEXT,
        received_at=INSTANT,
    ),
    "gct_patients": _build_schema(
        row_no=WHOLE,
        patient_id=TEXT,
        old_patient_id=TEXT,
        gender=TEXT,
        race=TEXT,
        age_at_diagnosis_year=TEXT,
        received_at=INSTANT,
    ),
    "gct_visits": _build_schema(
        visit_id=WHOLE,
        kind=TEXT,
        patient_id=TEXT,
        visit_date=TEXT,
        death=TEXT,
        site=TEXT,
        received_at=INSTANT,
    ),
    "solid_clinical": _build_schema(
        row_no=WHOLE,
        peds_id=TEXT,
        sex=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        vital_status=TEXT,
        age_primary_diagnosis=TEXT,
        histology=TEXT,
        stage_at_dx=TEXT,
        received_at=INSTANT,
    ),
    "core_patients": _build_schema(
        row_no=WHOLE,
        record_id=TEXT,
        system_patient_id=TEXT,
        upi=WHOLE,
        sex=TEXT,
        race=TEXT,
        ethnicity=TEXT,
        age_first_visit=TEXT,
        age_last_followup=TEXT,
        last_vital_status=TEXT,
        age_first_event=TEXT,
        first_event_type=TEXT,
        age_diagnosis=TEXT,
        dx_group=TEXT,
        dx_code=TEXT,
        dx_name=TEXT,
        metastasis_diagnosis=TEXT,
        remarks=TEXT,
        source_file=TEXT,
        received_at=INSTANT,
    ),
    "specimens": _build_schema(
        row_no=WHOLE,
        kind=TEXT,
        item_id=TEXT,
        parent_id=TEXT,
        availability_pathimg=TEXT,
        received_at=INSTANT,
    ),
    "path_images": _build_schema(
        row_no=WHOLE,
        source_name=TEXT,
        owner_id=TEXT,
        source_filename=TEXT,
        batch_label=TEXT,
        scanned_at=INSTANT,
        received_at=INSTANT,
    ),
}

METADATA_SCHEMAS = {
    "map_rules": _build_schema(
        row_no=WHOLE,
        sheet=TEXT,
        source_var=TEXT,
        source_value=TEXT,
        dest_var=TEXT,
        dest_value=TEXT,
        dest_label=TEXT,
    ),
    "data_dictionary": _build_schema(
        row_no=WHOLE,
        target_table=TEXT,
        variable_name=TEXT,
        data_type=TEXT,
        is_nullable=TEXT,
        primary_key=TEXT,
        display_filter=TEXT,
    ),
}

NOTICE_SCHEMAS = {
    "consent_withdrawals": _build_schema(
        row_no=WHOLE,
        source_project=TEXT,
        patient_key=TEXT,
        withdrawn_at=INSTANT,
        received_at=INSTANT,
    ),
}

INPUT_SCHEMAS = EXPORT_SCHEMAS | METADATA_SCHEMAS | NOTICE_SCHEMAS

# Minimum required schema for exports that are not declared here.
BASE_EXPORT_SCHEMA = _build_schema(row_no=WHOLE)

REGISTRY_TABLE = "registry"
REGISTRY_SCHEMA = _build_schema(
    system_patient_id=TEXT,
    record_id=TEXT,
    source_project_patient_id=TEXT,
    sex=TEXT,
    race=TEXT,
    ethnicity=TEXT,
    age_first_visit=REAL,
    age_last_followup=REAL,
    last_vital_status=TEXT,
    age_first_event=REAL,
    first_event_type=TEXT,
    age_diagnosis=REAL,
    dx_vocab=TEXT,
    dx_group=TEXT,
    dx_code=TEXT,
    dx_name=TEXT,
    metastasis_diagnosis=TEXT,
    pathimg=TEXT,
    n_pathimg=WHOLE,
    source_project=TEXT,
    data_version=TEXT,
    upi=REAL,
)
PATIENT_KEY = ["source_project", "source_project_patient_id"]
AGE_COLUMNS = (
    "age_first_visit",
    "age_last_followup",
    "age_first_event",
    "age_diagnosis",
)

# The registry's string columns, excluding patient and record identifiers.
DESCRIPTIVE_COLUMNS = tuple(
    field.name
    for field in REGISTRY_SCHEMA
    if field.dataType == TEXT
    and field.name not in ("system_patient_id", "record_id", *PATIENT_KEY)
)

# A staging table holds a subset of the registry columns, plus the row_no of each record's source export row.
STAGE_SCHEMA = StructType([StructField("source_row", WHOLE), *REGISTRY_SCHEMA])
