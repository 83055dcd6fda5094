"""Predict the probability that an employer pays a future period late.

Each employer is assumed to have its own late-payment probability. A nonparametric prior over these probabilities
is fitted by expectation maximisation: most employers almost always pay on time, and a few almost never do. The
prediction is the posterior mean given the employer's history, so short histories shrink towards the prior.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from settlemill.functions.dates import due_date
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.operators.history import HAS_EMPLOYER_AND_PERIOD
from settlemill.operators.joins import union_all
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_table
from settlemill.storage import materialize

# Discrete late-payment probabilities over which the prior is defined.
PROBABILITY_GRID = np.linspace(0.01, 0.99, 50)
FIT_ITERATIONS = 200

# Pseudocount spread uniformly over the grid, so that a small sample cannot drive any prior weight to zero.
EMPLOYER_PSEUDOCOUNT = 2


def label_late_payments(payments: DataFrame) -> DataFrame:
    """Label each employer and paid period as ``late`` if its earliest payment was after the due date."""
    return (
        payments.filter(f"{HAS_EMPLOYER_AND_PERIOD} AND pay_date IS NOT NULL")
        .groupBy("employer", "period")
        .agg(*to_aliased_columns(first_paid="min(pay_date)"))
        .selectExpr("employer", "period", f"first_paid > {due_date('period')} AS late")
    )


def train(cases: DataFrame) -> DataFrame:
    """Estimate ``p_late`` per employer, with the observed late rate as ``p_baseline``.

    The row with a null employer holds the defaults for unseen employers.
    """
    employer_stats = cases.groupBy("employer").agg(
        *to_aliased_columns(periods="count(*)", late="count_if(late)")
    )
    histogram = employer_stats.groupBy("periods", "late").count().toArrow()
    period_counts, late_counts, employer_counts = (
        column.to_numpy() for column in histogram.columns
    )
    prior = fit_prior(period_counts, late_counts, employer_counts)
    posterior_means = histogram.append_column(
        "p_late",
        pa.array(posterior(prior, period_counts, late_counts) @ PROBABILITY_GRID),
    )

    spark = cases.sparkSession
    predictions = employer_stats.join(
        spark.createDataFrame(posterior_means).hint("broadcast"), ["periods", "late"]
    )
    overall_late_rate = (
        late_counts @ employer_counts / max(period_counts @ employer_counts, 1)
    )
    defaults = spark.sql(
        f"SELECT {prior @ PROBABILITY_GRID}D AS p_late, {overall_late_rate}D AS p_baseline"
    )
    return union_all(
        [
            predictions.selectExpr(
                "employer", "p_late", "late / periods AS p_baseline"
            ),
            defaults,
        ]
    )


def fit_prior(
    period_counts: np.ndarray, late_counts: np.ndarray, employer_counts: np.ndarray
) -> np.ndarray:
    """Fit the prior over ``PROBABILITY_GRID`` from the number of employers per (period count, late count) pair.

    The number of distinct pairs is bounded by the length of the history, regardless of the number of employers.
    """
    uniform = prior = np.full(len(PROBABILITY_GRID), 1 / len(PROBABILITY_GRID))
    for _ in range(FIT_ITERATIONS):
        counts = (
            employer_counts @ posterior(prior, period_counts, late_counts)
            + EMPLOYER_PSEUDOCOUNT * uniform
        )
        prior = counts / counts.sum()
    return prior


def posterior(
    prior: np.ndarray, period_counts: np.ndarray, late_counts: np.ndarray
) -> np.ndarray:
    """Return the posterior over ``PROBABILITY_GRID`` for each (period count, late count) pair."""
    log_weights = (
        np.log(prior)
        + np.outer(late_counts, np.log(PROBABILITY_GRID))
        + np.outer(period_counts - late_counts, np.log1p(-PROBABILITY_GRID))
    )
    return np.exp(log_weights - np.logaddexp.reduce(log_weights, axis=1, keepdims=True))


def score(cases: DataFrame, model: DataFrame) -> DataFrame:
    """Add the model's ``p_late`` and ``p_baseline`` to each case, using the defaults for unseen employers."""
    defaults = model.filter("employer IS NULL").drop("employer").first().asDict()
    return cases.join(model, "employer", "left").fillna(defaults)


def quality(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and the baseline.

    Predictions depend only on the period and late counts, so the window has few distinct values to sort.
    """
    label_counts = (
        scored.selectExpr(
            "late",
            "stack(2, 'model', p_late, 'baseline', p_baseline) AS (predictor, p)",
        )
        .groupBy("predictor", "p")
        .agg(*to_aliased_columns(late="count_if(late)", punctual="count_if(NOT late)"))
    )
    return (
        with_columns(
            label_counts,
            outranked="sum(punctual) OVER (PARTITION BY predictor ORDER BY p) - punctual / 2",
        )
        .groupBy("predictor")
        .agg(
            *to_aliased_columns(
                cases="sum(late + punctual)",
                auc="try_divide(sum(late * outranked), double(sum(late)) * sum(punctual))",
                mean_squared_error="sum(late * pow(1 - p, 2) + punctual * pow(p, 2)) / sum(late + punctual)",
            )
        )
    )


def late_payment_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    first_scored_period: str = "202309",
) -> DataFrame:
    """Train on periods before ``first_scored_period``, save the model, and score the rest with the saved model.

    Reports holdout metrics for the model and the baseline to the ``late_payment_quality`` table.
    """
    warehouse = Warehouse(spark, output)
    cases = materialize(
        label_late_payments(read_table(spark, data_dir, "payment_history"))
    )
    model_table = warehouse.table("late_payment_model")
    model_table.overwrite(train(cases.filter(cases.period < first_scored_period)))
    scored = score(
        cases.filter(cases.period >= first_scored_period), model_table.read()
    )
    warehouse.report("late_payment_quality", quality(scored))
    return scored.select("employer", "period", "late", "p_late")
