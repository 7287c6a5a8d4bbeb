"""Enrich study records with the hospital's person numbers from a large lookup table."""

from pyspark.sql import DataFrame, SparkSession

from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import left_join
from caseloom.operators.mapping import deduplicate_lookup
from caseloom.plans.ose import OSE
from caseloom.plans.rms import RMS
from caseloom.sources.exports import Exports, InputFolders


def look_up_person_numbers(
    spark: SparkSession,
    input_folder: InputFolders,
    lookup: str = "core_patients",
    key: str = "record_id",
    value: str = "upi",
) -> DataFrame:
    """Join each bone and muscle tumour record to the value from the last lookup row matching its record ID.

    ``lookup_row`` identifies that row, and ``n_values`` above 1 indicates conflicting lookup values for the key.
    """
    exports = Exports(spark, input_folder)
    records = union_by_name(
        exports.read(source.export).selectExpr(
            f"'{source.name}' AS source_project", "row_no AS source_row", "record_id"
        )
        for source in (OSE, RMS)
    )
    deduplicated_lookup = deduplicate_lookup(
        exports.read_whole(lookup), key, value, "row_no"
    )
    return left_join(
        records, deduplicated_lookup, {"record_id": key}, match_nulls=False
    ).fillna({"n_values": 0})
