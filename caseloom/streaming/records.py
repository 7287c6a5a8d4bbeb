"""Streaming jobs for patient records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.functions.dates import utc_day
from caseloom.identity.crosswalk import Crosswalk
from caseloom.operators.checks import codebook_checks
from caseloom.operators.columns import with_constants
from caseloom.operators.ids import get_id_usage
from caseloom.operators.joins import left_join
from caseloom.operators.summaries import summarize_columns
from caseloom.plans.ose import harmonize_clinical
from caseloom.plans.stage import RECORDS_TABLE, Source, validate_stage
from caseloom.settings import PATIENT_ID, RUN_DATE
from caseloom.sources.keyed_table import KeyedTable
from caseloom.sources.metadata import Codebook, Dictionary, RuleBook
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.schemas import PATIENT_KEY
from caseloom.streaming.progress import (
    process_available_data,
    build_upsert_writer,
    build_versioned_writer,
)


def harmonize_arriving_ose(
    clinical_df: DataFrame,
    rules: RuleBook,
    dictionary: Dictionary,
    output_folder: str,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Harmonize incoming bone tumour records and append each batch to staging with its validation findings."""
    output = VersionedOutput.under(clinical_df.sparkSession, output_folder, "ose")

    def write_batch(version: OutputVersion, batch_df: DataFrame) -> None:
        findings = validate_stage(
            version.write(RECORDS_TABLE, batch_df), rules, dictionary
        )
        version.write(
            "findings", with_constants(findings, batch=version.facts["batch"])
        )

    process_available_data(
        build_versioned_writer(
            harmonize_clinical(clinical_df, rules, run_date), output, write_batch
        )
    )
    return output.read_all(RECORDS_TABLE)


def assign_arriving_ids(
    rows: DataFrame, source: Source, core: DataFrame, output_folder: str
) -> DataFrame:
    """Assign a permanent patient ID to each incoming row, continuing after the highest ID in ``core``.

    New patients in a micro-batch are numbered in order of their first ``row_no``. The new IDs and the
    rows they were assigned to are committed atomically.
    """
    output = VersionedOutput.under(rows.sparkSession, output_folder, "patient_ids")
    crosswalk = Crosswalk(
        output, start_after=get_id_usage(core, "system_patient_id", PATIENT_ID).highest
    )

    def write_batch(version: OutputVersion, batch_df: DataFrame) -> None:
        patient_ids = crosswalk.extend(
            version, batch_df, release=version.facts["batch"] + 1
        )
        rows_with_ids = left_join(batch_df, patient_ids, PATIENT_KEY)
        version.write(
            "rows",
            rows_with_ids.select("row_no", source.patient_key, "system_patient_id"),
        )

    patient_keys = rows.selectExpr(
        "row_no",
        source.patient_key,
        f"{source.patient_key} AS source_project_patient_id",
    )
    process_available_data(
        build_versioned_writer(
            with_constants(patient_keys, source_project=source.name, source_rank=0),
            output,
            write_batch,
        )
    )
    return output.read_all("rows")


def monitor_codes(rows: DataFrame, codebook: Codebook, output_folder: str) -> DataFrame:
    """Maintain a table of missing and invalid code counts per coded column and UTC arrival date."""
    invalid_conditions = {
        check.column_name: check.fails for check in codebook_checks(rows, codebook)
    }

    def build_metrics(column_name: str) -> dict[str, Column]:
        return {
            "n_rows": F.count("*"),
            "n_missing": F.count_if(F.isnull(column_name)),
            "n_illegal": F.count_if(invalid_conditions.get(column_name, F.lit(False))),
        }

    rows_with_day = rows.withColumn("received_day", utc_day("received_at"))
    report_table = KeyedTable(
        VersionedOutput.under(rows.sparkSession, output_folder, "code_report"),
        ["received_day", "column_name"],
    )
    process_available_data(
        build_upsert_writer(
            summarize_columns(
                rows_with_day,
                list(invalid_conditions),
                build_metrics,
                by=["received_day"],
            ),
            report_table,
        )
    )
    return report_table.read()
