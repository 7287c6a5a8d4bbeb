"""Row count reconciliation between the exports and the registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.operators.columns import union_by_name
from caseloom.plans.core import CORE
from caseloom.plans.registry import (
    CORE_ROWS,
    LINEAGE_COLUMNS,
    SOURCES,
    merge_records,
    get_registry_lineage,
    materialize_stages,
    find_registry_versions,
)
from caseloom.plans.stage import RECORDS_TABLE
from caseloom.sources.exports import Exports, InputFolders


def _load_lineage_and_registry(exports: Exports) -> tuple[DataFrame, DataFrame]:
    versions = find_registry_versions(exports)
    if versions and CORE_ROWS in (latest := versions[max(versions)]).schemas:
        return get_registry_lineage(latest), latest.read(RECORDS_TABLE)
    core, stages = materialize_stages(exports)
    return union_by_name(
        records.select(LINEAGE_COLUMNS) for records in (core, *stages)
    ), merge_records(core, stages)


def reconcile_row_counts(spark: SparkSession, input_folder: InputFolders) -> DataFrame:
    """Report, per source, how many rows were dropped, added by join fan-out and removed as duplicates.

    If the input folders include a release, its published rows are counted and nothing is rebuilt. In that case,
    rows of patients who had already withdrawn and rows that arrived after the release count as dropped.
    """
    exports = Exports(spark, input_folder)
    lineage, registry = _load_lineage_and_registry(exports)
    input_counts = union_by_name(
        exports.as_delivered(source.export).selectExpr(
            f"'{source.name}' AS source_project", "count(*) AS n_input"
        )
        for source in (CORE, *SOURCES)
    )
    stage_counts = (
        lineage.groupBy(LINEAGE_COLUMNS)
        .count()
        .groupBy("source_project")
        .agg(
            F.count("*").alias("n_kept"),
            F.sum("count").alias("n_stage"),
            F.max("count").alias("max_fanout"),
        )
    )
    registry_counts = registry.groupBy("source_project").agg(
        F.count("*").alias("n_registry"),
        F.count_if(F.isnull("system_patient_id")).alias("n_without_id"),
    )
    counts = (
        input_counts.join(stage_counts, "source_project", "left")
        .join(registry_counts, "source_project", "left")
        .fillna(0)
    )
    return counts.selectExpr(
        "source_project",
        "n_input",
        "n_input - n_kept AS n_dropped",
        "n_stage - n_kept AS n_multiplied",
        "max_fanout",
        "n_stage",
        "n_stage - n_registry AS n_repeats",
        "n_registry",
        "n_without_id",
    )
