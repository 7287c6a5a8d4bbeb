"""Record linkage: match records to the same person through shared identifiers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name
from caseloom.operators.graphs import connected_components, resolve_pointer_chains
from caseloom.operators.joins import inner_join, left_join
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint

# Person identifier columns for each export. Values are only matched within the same export and column.
IDENTIFIER_COLUMNS = {
    "core_patients": ("upi", "system_patient_id"),
    "ose_clinical": ("system_patient_id",),
    "rms_clinical": ("patient_usi",),
}


def _build_record_edges(tables: dict[str, DataFrame]) -> DataFrame:
    """Link records sharing an identifier to their minimum record ID, forming a star graph rather than all pairs."""
    identifiers_df = union_by_name(
        df.selectExpr(
            "record_id",
            f"'{name}.{column}' AS kind",
            f"CAST({column} AS string) AS value",
        )
        for name, df in tables.items()
        for column in IDENTIFIER_COLUMNS[name]
    ).dropna()
    hubs_df = identifiers_df.groupBy("kind", "value").agg(
        F.min("record_id").alias("hub"), F.max("record_id").alias("last")
    )
    return inner_join(
        identifiers_df, hubs_df.filter("hub < last"), ["kind", "value"]
    ).select("record_id", "hub")


def link_patient_records(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Group records by person across sources, using connected components over shared identifiers.

    ``person_key`` is the minimum record ID in each component.
    """
    exports = Exports(spark, input_folder)
    tables = {
        name: exports.read(name).filter(F.isnotnull("record_id"))
        for name in IDENTIFIER_COLUMNS
    }
    records_df = (
        union_by_name(
            df.selectExpr("record_id", f"{1 << bit} AS held_by")
            for bit, df in enumerate(tables.values())
        )
        .groupBy("record_id")
        .agg(F.bit_or("held_by").alias("held_by"))
    )
    linked_df = left_join(
        records_df,
        connected_components(_build_record_edges(tables)),
        {"record_id": "node"},
    )
    components_df = checkpoint(
        linked_df.withColumn("component", F.coalesce("component", "record_id"))
    )
    persons_df = components_df.groupBy("component").agg(
        F.min("record_id").alias("person_key"),
        F.count("*").alias("n_records"),
        F.bit_count(F.bit_or("held_by")).alias("n_sources"),
    )
    return left_join(components_df, persons_df, "component").drop(
        "held_by", "component"
    )


def resolve_old_patient_ids(
    spark: SparkSession, input_folder: InputFolders
) -> DataFrame:
    """Resolve each germ cell tumour patient's chain of previous IDs to the original ID, and flag cycles.

    The previous ID is taken from each patient's last row by ``row_no``.
    """
    pointers_df = (
        Exports(spark, input_folder)
        .read("gct_patients")
        .filter(F.isnotnull("patient_id"))
        .groupBy("patient_id")
        .agg(F.expr("max_by(nullif(old_patient_id, patient_id), row_no)"))
    )
    resolved_df = resolve_pointer_chains(pointers_df).toDF(
        "patient_id", "first_id", "n_steps"
    )
    return resolved_df.withColumn("in_cycle", F.isnull("first_id"))
