"""Rank worker rows for audit by contribution anomaly score.

A worker's main contribution is roughly linear in a few products of salary, days and the employer's risk premium.
The rates are fitted by least squares on relative errors, then refitted without the previous fit's outliers so
that anomalies do not bias the model. A row's score is its absolute deviation divided by the typical deviation.
Missing inputs are imputed with the median, and incomplete rows are scored against their own, wider typical
deviation.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlemill.functions.numbers import AMOUNT_TYPE, TOTAL, sum_amounts
from settlemill.functions.sql import with_columns, to_aliased_columns
from settlemill.layouts import BRANCHES
from settlemill.operators.history import deduplicate_history
from settlemill.operators.joins import attach
from settlemill.operators.numbering import add_row_numbers
from settlemill.sinks.warehouse import Warehouse
from settlemill.sources.tables import read_table
from settlemill.storage import materialize

FIT_ITERATIONS = 3
OUTLIER_SCORE = 5

# Salary quantiles at which the contribution rate may change (knots of the piecewise linear model).
KNOT_QUANTILES = (0.25, 0.35, 0.5, 0.8)

# Smoothing term added to both amounts before comparison, so a few cents on a tiny contribution are not flagged.
SMALL_AMOUNT = 50

# Approximate contribution as a fraction of insured pay. Only used to weight rows.
APPROX_RATE = 0.1

# Lower bound on the typical relative deviation.
MIN_SPREAD = 0.01

# Converts a median absolute deviation to a standard deviation.
MAD_TO_SIGMA = 1.4826

KEY_COLUMNS = ("file_name", "employer", "period", "folio", "nss")
INPUT_COLUMNS = ("salary", "days", "sick_days", "absent_days", "risk_premium")


@dataclass(frozen=True)
class ContributionModel:
    """Fitted rates keyed by SQL term, and the typical deviations of complete and incomplete rows."""

    rates: dict[str, float]
    spread: float = MIN_SPREAD
    incomplete_spread: float = MIN_SPREAD

    @property
    def expected(self) -> str:
        """SQL expression for a row's expected contribution."""
        return f"greatest({' + '.join(f'{rate}D * {term}' for term, rate in self.rates.items())}, 0)"

    @property
    def deviation(self) -> str:
        """SQL expression for the absolute log ratio of actual to expected, so 10x and 0.1x count equally."""
        return (
            f"abs(ln((amount + {SMALL_AMOUNT}) / ({self.expected} + {SMALL_AMOUNT})))"
        )

    @property
    def usual_deviation(self) -> str:
        """SQL expression for the typical deviation, depending on whether the row has all inputs."""
        return f"if(complete, {self.spread}D, {self.incomplete_spread}D)"

    @property
    def score(self) -> str:
        """SQL expression for the anomaly score: the deviation divided by the typical deviation."""
        return f"{self.deviation} / {self.usual_deviation}"


def get_worker_contributions(workers: DataFrame, employers: DataFrame) -> DataFrame:
    """Return deduplicated worker rows with their main ``contribution`` and the employer's premium in that file."""
    join_keys = ["file_name", "employer"]
    premiums = (
        employers.filter("risk_premium > 0 AND employer IS NOT NULL")
        .groupBy(join_keys)
        .agg(
            *to_aliased_columns(
                risk_premium="max(struct(processed_at, risk_premium)).risk_premium"
            )
        )
    )
    contributions = with_columns(
        deduplicate_history(workers),
        contribution=f"cast({sum_amounts(*BRANCHES)} AS {TOTAL})",
    )
    return attach(contributions, premiums, join_keys, "left").select(
        *KEY_COLUMNS, *INPUT_COLUMNS, "contribution"
    )


def with_features(contributions: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add feature columns, imputing missing inputs, and return the result with the model's SQL terms."""
    quantiles = ", ".join(map(str, (0.02, *KNOT_QUANTILES)))
    stats = contributions.selectExpr(
        *(
            f"coalesce(percentile_approx(double({name}), 0.5, 100), 0) AS {name}"
            for name in INPUT_COLUMNS
        ),
        f"coalesce(percentile_approx(double(salary), array({quantiles}), 1000), array(0D)) AS cuts",
    ).first()
    imputed = {
        name: f"greatest(coalesce(double({name}), {stats[name]}D), 0)"
        for name in INPUT_COLUMNS
    }
    features = with_columns(
        contributions,
        complete=" AND ".join(f"{name} IS NOT NULL" for name in INPUT_COLUMNS),
        amount="greatest(double(contribution), 0)",
        wage=imputed["salary"],
        premium=imputed["risk_premium"],
        insured_days=f"greatest({imputed['days']} - {imputed['sick_days']}, 0)",
        worked_days=f"greatest({imputed['days']} - {imputed['sick_days']} - {imputed['absent_days']}, 0)",
    )
    wage_floor, *knots = stats.cuts
    terms = [
        "insured_days",
        "wage * insured_days",
        "wage * worked_days",
        "wage * worked_days * premium",
    ]
    terms += [
        f"greatest(wage - {knot}D, 0) * insured_days"
        for knot in sorted(set(knots) - {wage_floor})
    ]
    return features, terms


def fit(features: DataFrame, terms: list[str]) -> ContributionModel:
    """Fit the rates on rows with a positive wage. Each iteration builds the normal equations in one aggregation."""
    model = ContributionModel({})
    inlier_filter = "true"
    for _ in range(FIT_ITERATIONS):
        rates = _fit_least_squares(
            features.filter(f"wage > 0 AND {inlier_filter}"),
            terms,
            model.usual_deviation,
        )
        model = ContributionModel(
            rates, *_estimate_spreads(features, ContributionModel(rates).deviation)
        )
        inlier_filter = f"{model.score} < {OUTLIER_SCORE}"
    return model


def contribution_anomaly_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return deduplicated worker rows with their ``expected`` contribution, ``score`` and 1-based ``audit_rank``.

    ``finding`` is null for non-outliers. Reports the fitted formula to the ``contribution_model`` table.
    """
    history = (
        read_table(spark, data_dir, name)
        for name in ("worker_history", "employer_history")
    )
    contributions = materialize(get_worker_contributions(*history))
    features, terms = with_features(contributions)
    model = fit(features, terms)
    Warehouse(spark, output).report(
        "contribution_model",
        spark.sql("SELECT ? AS formula, ? AS spread", [model.expected, model.spread]),
    )
    scored = features.select(
        *contributions.columns,
        *to_aliased_columns(
            expected=f"try_cast({model.expected} AS {AMOUNT_TYPE})",
            score=f"round({model.score}, 2)",
        ),
    )
    finding = f"""CASE
        WHEN score < {OUTLIER_SCORE} THEN NULL
        WHEN salary <= 0 THEN 'zero_salary'
        WHEN contribution > expected THEN 'too_high'
        ELSE 'too_low' END"""
    return add_row_numbers(
        with_columns(scored, finding=finding),
        [F.desc("score"), *contributions.columns],
        "audit_rank",
    )


def _fit_least_squares(
    features: DataFrame, terms: list[str], spread_expr: str
) -> dict[str, float]:
    """Fit the rates by weighted least squares.

    Each row is scaled by both its amount and its insured pay, which limits the influence of incorrect amounts.
    """
    scale_expr = f"((amount + {APPROX_RATE} * wage * insured_days + {SMALL_AMOUNT}) * {spread_expr})"
    scaled = features.selectExpr(
        *(f"{term} / {scale_expr} AS x{i}" for i, term in enumerate([*terms, "amount"]))
    )
    pairs = combinations_with_replacement(scaled.columns, 2)
    sums = scaled.selectExpr(
        f"array({', '.join(f'coalesce(sum({a} * {b}), 0)' for a, b in pairs)})"
    ).first()[0]
    moments = np.zeros((len(terms) + 1,) * 2)
    moments[np.triu_indices_from(moments)] = sums
    moments += np.triu(moments, 1).T
    rates = np.linalg.lstsq(moments[:-1, :-1], moments[:-1, -1], rcond=1e-13)[0]
    return dict(zip(terms, rates.tolist(), strict=True))


def _estimate_spreads(features: DataFrame, deviation_expr: str) -> list[float]:
    medians = (
        f"percentile_approx(if({condition}, {deviation_expr}, NULL), 0.5, 100)"
        for condition in ("complete", "NOT complete")
    )
    return [
        max(MAD_TO_SIGMA * (median or 0), MIN_SPREAD)
        for median in features.selectExpr(*medians).first()
    ]
