"""A Cox proportional hazards model, fitted by Newton's method with one Spark aggregation per iteration."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseloom.analytics.survival import with_survival_outcome
from caseloom.plans.ose import ose_records
from caseloom.sources.exports import Exports, InputFolders
from caseloom.sources.workspace import checkpoint

# Model covariates, as SQL expressions over a bone tumour record.
COVARIATES = {
    "metastasis": "IF(metastasis_diagnosis = 'Yes', 1D, 0D)",
    "male": "IF(sex = 'Male', 1D, 0D)",
    "age": "age_diagnosis",
}

MAX_ITERATIONS = 100

# Newton's method converges quadratically, so after a step this small the next would be floating-point noise.
CONVERGENCE_TOLERANCE = 1e-6


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_cox(cells: DataFrame, terms: Sequence[str], penalty: float) -> np.ndarray:
    """Maximise Breslow's log partial likelihood with an L2 penalty of ``penalty / 2`` times the squared coefficients.

    ``cells`` holds counts of patients (``n``) and ``deaths``, grouped by time (``tenths``) and covariate values.
    """
    coefficients = np.zeros(len(terms))
    current = _compute_likelihood(cells, terms, coefficients, penalty)
    step = np.linalg.solve(current.information, current.gradient)
    for _ in range(MAX_ITERATIONS):
        if np.abs(step).max() < CONVERGENCE_TOLERANCE:
            return coefficients + step
        candidate = _compute_likelihood(cells, terms, coefficients + step, penalty)
        if np.isfinite(
            candidate.value
        ) and candidate.value >= current.value - 1e-12 * abs(current.value):
            coefficients = coefficients + step
            current = candidate
            step = np.linalg.solve(current.information, current.gradient)
        else:
            step /= 2
    raise ArithmeticError(
        f"The hazard model did not converge in {MAX_ITERATIONS} steps"
    )


def _compute_likelihood(
    cells: DataFrame, terms: Sequence[str], coefficients: np.ndarray, penalty: float
) -> _Likelihood:
    """Compute the penalized log partial likelihood, its gradient and the information matrix.

    Moments are aggregated by time in Spark, so the driver collects only one row per tenth of a year.
    """
    n_terms = len(terms)
    linear_predictor = " + ".join(
        f"{float(coefficient)!r}D * {term}"
        for term, coefficient in zip(terms, coefficients)
    )
    moments = ["1", *terms, *(f"{left} * {right}" for left in terms for right in terms)]
    sums = [f"sum(deaths * {x})" for x in moments[: 1 + n_terms]] + [
        f"sum(n * exp({linear_predictor}) * {x})" for x in moments
    ]
    by_time = cells.groupBy("tenths").agg(F.expr(f"array({', '.join(sums)})")).collect()
    by_time_desc = np.array([row[1] for row in sorted(by_time, reverse=True)]).reshape(
        -1, len(sums)
    )

    deaths = by_time_desc[:, 0]
    event_covariate_sums = by_time_desc[:, 1 : 1 + n_terms].sum(axis=0)
    risk_set_sums = by_time_desc[:, 1 + n_terms :].cumsum(axis=0)
    weight = risk_set_sums[:, :1]
    with np.errstate(all="ignore"):
        mean = risk_set_sums[:, 1 : 1 + n_terms] / weight
        covariance = (risk_set_sums[:, 1 + n_terms :] / weight).reshape(
            -1, n_terms, n_terms
        ) - mean[:, :, None] * mean[:, None, :]
        return _Likelihood(
            event_covariate_sums @ coefficients
            - deaths @ np.log(weight[:, 0])
            - penalty * coefficients @ coefficients / 2,
            event_covariate_sums - deaths @ mean - penalty * coefficients,
            np.tensordot(deaths, covariance, axes=1) + penalty * np.eye(n_terms),
        )


def survival_hazard_model(
    spark: SparkSession, input_folder: InputFolders, penalty: float = 1.0
) -> DataFrame:
    """Estimate mortality hazard ratios for metastasis, sex and age at diagnosis in bone tumour patients.

    Uses the last complete record for each patient. The L2 penalty keeps the estimates finite even
    when a covariate perfectly separates the outcomes.
    """
    records = with_survival_outcome(ose_records(Exports(spark, input_folder))).filter(
        "source_project_patient_id IS NOT NULL AND sex IN ('Male', 'Female') AND metastasis_diagnosis IN ('Yes', 'No')"
    )
    expressions = {"tenths": "tenths", "died": "died", **COVARIATES}
    patients = records.groupBy("source_project_patient_id").agg(
        *(
            F.expr(f"max_by({expression}, source_row) AS {name}")
            for name, expression in expressions.items()
        )
    )
    cells = checkpoint(
        patients.groupBy("tenths", *COVARIATES).agg(
            F.count("*").alias("n"), F.count_if("died").alias("deaths")
        )
    )
    coefficients = fit_cox(cells, list(COVARIATES), penalty)
    totals = cells.selectExpr(
        "coalesce(sum(n), 0) AS n_patients", "coalesce(sum(deaths), 0) AS n_deaths"
    )
    estimates = F.map_from_arrays(F.lit(list(COVARIATES)), F.lit(coefficients.tolist()))
    return totals.select(F.explode(estimates).alias("term", "coefficient"), "*").select(
        "term",
        "coefficient",
        F.exp("coefficient").alias("hazard_ratio"),
        "n_patients",
        "n_deaths",
    )
