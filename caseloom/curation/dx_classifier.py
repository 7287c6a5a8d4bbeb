"""Classify free-text diagnosis names into diagnosis groups.

Names seen in training get their most frequent label. Unseen names are classified by naive Bayes on
character trigrams, which are robust to typos. The model consists of three count tables, so training
uses aggregations and prediction uses joins, both over distinct names only.
"""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caseloom.functions.dates import utc_midnight
from caseloom.functions.text import normalize_column, strip
from caseloom.operators.columns import union_by_name
from caseloom.operators.joins import anti_join, inner_join, left_join
from caseloom.operators.spelling import trigrams
from caseloom.settings import PREVIOUS_RUN_DATE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.outputs import VersionedOutput, OutputVersion
from caseloom.sources.workspace import checkpoint

SMOOTHING = 0.1


def _trigrams(name: str) -> Column:
    return F.explode(trigrams(name)).alias("trigram")


def _get_most_common_label(counts: DataFrame, *keys: str) -> DataFrame:
    """Return each group's most frequent label, with its share as ``confidence``. Ties go to the smallest label."""
    totals = counts.groupBy(*keys, "label").agg(F.sum("n").alias("n"))
    return totals.groupBy(*keys).agg(
        F.min(F.struct(-F.col("n"), "label"))["label"].alias("predicted"),
        (F.max("n") / F.sum("n")).alias("confidence"),
    )


@dataclass(frozen=True)
class DiagnosisModel:
    """Diagnosis classifier backed by training counts per (name, label), per (trigram, label) and per label."""

    names: DataFrame
    trigrams: DataFrame
    labels: DataFrame

    @classmethod
    def train(cls, training_df: DataFrame, version: OutputVersion) -> None:
        """Train on (dx_name, label) rows and write the model to ``version``."""
        name_counts = training_df.groupBy(
            normalize_column("dx_name").alias("name"), "label"
        ).agg(F.count("*").alias("n"))
        names = version.write("names", name_counts)
        occurrences = names.select(_trigrams("name"), "label", "n")
        trigram_counts = version.write(
            "trigrams",
            occurrences.groupBy("trigram", "label").agg(F.sum("n").alias("n")),
        )
        label_counts = union_by_name(
            [
                names.select("label", "n"),
                trigram_counts.selectExpr("label", "n AS n_trigrams"),
            ]
        )
        version.write(
            "labels",
            label_counts.groupBy("label")
            .sum("n", "n_trigrams")
            .toDF("label", "n", "n_trigrams"),
        )

    @classmethod
    def load(cls, version: OutputVersion) -> DiagnosisModel:
        """Load a saved model from ``version``."""
        return cls(*(version.read(table.name) for table in fields(cls)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` to a DataFrame with a ``dx_name`` column."""
        normalized = df.withColumn("name", normalize_column("dx_name"))
        name_lookup = _get_most_common_label(self.names, "name")
        unseen_names = anti_join(
            normalized.select("name").distinct(), self.names.select("name"), "name"
        )
        predictions = left_join(
            normalized,
            union_by_name([name_lookup, self._by_trigrams(unseen_names)]),
            "name",
        ).drop("name")
        fallback = _get_most_common_label(self.labels).first()
        return predictions.withColumns(
            {
                name: F.coalesce(name, F.lit(value))
                for name, value in fallback.asDict().items()
            }
        )

    def _by_trigrams(self, names: DataFrame) -> DataFrame:
        """Classify each name by naive Bayes over labels sharing a trigram with it, ignoring out-of-vocabulary trigrams."""
        vocabulary = checkpoint(self.trigrams.select("trigram").distinct())
        known_trigrams = inner_join(
            names.select("name", _trigrams("name")), vocabulary, "trigram"
        )
        known_trigrams = known_trigrams.withColumn(
            "n_known", F.count("*").over(Window.partitionBy("name"))
        )
        evidence = (
            inner_join(known_trigrams, self.trigrams, "trigram")
            .groupBy("name", "n_known", "label")
            .agg(F.sum(F.log1p(F.col("n") / SMOOTHING)).alias("evidence"))
        )
        unseen_log_prob = F.log(
            SMOOTHING / (F.col("n_trigrams") + SMOOTHING * vocabulary.count())
        )
        score = F.log("n") + F.col("n_known") * unseen_log_prob + F.col("evidence")
        odds = F.exp(score - F.max(score).over(Window.partitionBy("name")))
        scored = inner_join(evidence, self.labels, "label").select(
            "name", "label", odds.alias("n")
        )
        return _get_most_common_label(scored, "name")


def _evaluate_accuracy(training_df: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare accuracy on labelled rows with a baseline: exact name lookup, falling back to the most frequent label."""
    counts = checkpoint(
        training_df.groupBy("dx_name", "label").agg(F.count("*").alias("n"))
    )
    lookup = _get_most_common_label(counts, "dx_name").selectExpr(
        "dx_name", "predicted AS looked_up"
    )
    baseline = F.coalesce(
        "looked_up", F.lit(_get_most_common_label(counts).first().predicted)
    )
    return left_join(predictions.filter(F.isnotnull("label")), lookup, "dx_name").agg(
        F.count("*").alias("n_labelled"),
        F.avg(F.col("label").eqNullSafe(F.col("predicted")).cast("int")).alias(
            "accuracy"
        ),
        F.avg(F.col("label").eqNullSafe(baseline).cast("int")).alias(
            "baseline_accuracy"
        ),
    )


def predict_dx_group(
    spark: SparkSession,
    input_folder: InputFolders,
    output_folder: str | None = None,
    trained_before: date = PREVIOUS_RUN_DATE,
) -> DataFrame:
    """Train on labelled core rows received before ``trained_before`` and predict a diagnosis group for the rest.

    The model, its predictions and its accuracy on the labelled holdout rows are written to one output version.
    """
    is_training_row = F.isnotnull("dx_group") & (
        F.col("received_at") < utc_midnight(trained_before)
    )
    records = (
        Exports(spark, input_folder)
        .read("core_patients")
        .filter(F.isnotnull("dx_name"))
    )
    training_df, scoring_df = (
        records.filter(condition).select(
            "row_no", "dx_name", strip("dx_group").alias("label")
        )
        for condition in (is_training_row, ~is_training_row)
    )
    with VersionedOutput.under(
        spark, output_folder, "dx_model"
    ).new_version() as version:
        DiagnosisModel.train(training_df, version)
        predictions = version.write(
            "predictions", DiagnosisModel.load(version).predict(scoring_df)
        )
        version.write("accuracy", _evaluate_accuracy(training_df, predictions))
    return predictions
