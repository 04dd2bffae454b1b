"""Predict the probability that a source's next load fails.

Failure rates vary by source, and outages last for days. The risk therefore interpolates between the
source's historical failure rate and the outcome of its last load:

    risk = rate + persistence * (last outcome - rate)

For sources with little history, the rate is shrunk towards the overall rate in the training data.
`persistence` is fitted on the same data by ridge regression.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, unix_date, zeroifnull

from feedcheck.models.history import is_before_cutoff
from feedcheck.tables import BATCH_KEY

# Pseudo-count for both priors: loads at the overall rate for `rate`, and one-off failures for `persistence`.
PRIOR_WEIGHT = 30

# Sum in fixed-point integers so that the fit does not depend on row order.
_FIXED_POINT_SCALE = 1_000_000


@dataclass(frozen=True)
class RiskModel:
    """The failure rate across all sources, and how strongly a failure persists into the next load."""

    overall_rate: float
    persistence: float


def fit_risk_model(history: DataFrame) -> RiskModel:
    """Fit the model by predicting each metric row from earlier rows of the same source."""
    failure_count, load_count = history.agg(
        count_if(_has_failed_jobs()), count("*")
    ).first()
    overall_rate = (failure_count + 0.5) / (load_count + 1)
    lagged_residual = col("surprise")
    residual = _has_failed_jobs().cast("int") - col("rate")
    sums = (
        zeroifnull(
            F.sum((lagged_residual * factor * _FIXED_POINT_SCALE).cast("bigint"))
        )
        for factor in (residual, lagged_residual)
    )
    sum_of_products, sum_of_squares = (
        _with_failure_history(history, overall_rate).agg(*sums).first()
    )
    return RiskModel(
        overall_rate,
        min(
            max(
                sum_of_products / (sum_of_squares + PRIOR_WEIGHT * _FIXED_POINT_SCALE),
                0.0,
            ),
            1.0,
        ),
    )


def predict_risks(model: RiskModel, metrics: DataFrame) -> DataFrame:
    """Return each metric row's actual outcome (`failed`) and the `risk` predicted from earlier rows."""
    risk = col("rate") + model.persistence * col("surprise")
    features_df = _with_failure_history(metrics, model.overall_rate)
    return features_df.select(
        *BATCH_KEY, _has_failed_jobs().alias("failed"), risk.alias("risk")
    )


def failure_risk(metrics: DataFrame, cutoff: date) -> DataFrame:
    """Fit on rows before `cutoff` and return predicted risks and actual outcomes for the held-out rows."""
    return predict_risks(
        fit_risk_model(metrics.filter(is_before_cutoff(cutoff))), metrics
    ).filter(~is_before_cutoff(cutoff))


def _has_failed_jobs() -> Column:
    return col("failed_jobs_count") > 0


def _with_failure_history(metrics: DataFrame, overall_rate: float) -> DataFrame:
    """Add the source's smoothed failure `rate` over earlier dates, and `surprise`, its last outcome minus that rate."""
    source_window = Window.partitionBy("source_id").orderBy(unix_date("batch_date"))
    preceding_window = source_window.rangeBetween(Window.unboundedPreceding, -1)
    failure_count = count_if(_has_failed_jobs()).over(preceding_window)
    load_count = count("*").over(preceding_window)
    rate = (failure_count + PRIOR_WEIGHT * overall_rate) / (load_count + PRIOR_WEIGHT)
    last_outcome = last(_has_failed_jobs().cast("int")).over(preceding_window)
    return metrics.withColumns(
        {"rate": rate, "surprise": zeroifnull(last_outcome - rate)}
    )
