"""Regression imputation of missing ages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.functions.parsing import read_number
from caseloom.operators.joins import left_join
from caseloom.settings import MAX_PLAUSIBLE_AGE
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint


def _plausible_age_or_null(name: str) -> Column:
    age = read_number(name)
    return F.when(age.between(0, MAX_PLAUSIBLE_AGE), age).alias(name)


def _fit_linear_models(training_df: DataFrame, min_rows: int) -> DataFrame:
    """Fit one least-squares regression per diagnosis group and one over all rows, in a single pass."""
    x, y = "age_first_visit", "age_diagnosis"
    models = training_df.rollup("dx_group").agg(
        F.struct(
            F.when(F.grouping("dx_group") == 0, "group")
            .otherwise("overall")
            .alias("model"),
            F.count("*").alias("n_train"),
            F.regr_intercept(y, x).alias("intercept"),
            F.regr_slope(y, x).alias("slope"),
        ).alias("fit"),
        (F.min(x) < F.max(x)).alias("has_spread"),
    )
    return models.filter(F.col("has_spread") & (F.col("fit.n_train") >= min_rows)).drop(
        "has_spread"
    )


def impute_diagnosis_age(
    spark: SparkSession, input_folder: InputFolders, min_rows: int = 30
) -> DataFrame:
    """Impute missing age at diagnosis in core rows from age at first visit.

    Uses the diagnosis group's model if it was fitted on at least ``min_rows`` rows, otherwise the overall model.
    """
    core = Exports(spark, input_folder).read("core_patients")
    records = core.select(
        "row_no",
        "dx_group",
        _plausible_age_or_null("age_first_visit"),
        _plausible_age_or_null("age_diagnosis"),
    )
    records = records.filter(F.isnotnull("age_first_visit"))
    models = checkpoint(
        _fit_linear_models(records.filter(F.isnotnull("age_diagnosis")), min_rows)
    )
    overall_model = models.filter("fit.model = 'overall'").select("fit").scalar()
    missing_age_df = left_join(
        records.filter(F.isnull("age_diagnosis")), models, "dx_group", match_nulls=False
    )
    estimate = F.expr("fit.intercept + fit.slope * age_first_visit")
    return missing_age_df.withColumn("fit", F.coalesce("fit", overall_model)).select(
        "row_no",
        "dx_group",
        "age_first_visit",
        F.coalesce("fit.model", F.lit("none")).alias("model"),
        "fit.n_train",
        F.when(estimate < 0, 0.0).otherwise(estimate).alias("imputed_age"),
    )
