"""Multivariate anomaly detection for batches, even when each individual metric is within its threshold."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr, var_pop

from feedcheck.models.history import is_before_cutoff, is_baseline_batch
from feedcheck.tables import BATCH_KEY

# Each metric is scaled by its default warning threshold.
FEATURES = (
    "double(1 - completeness_rate) / 0.05d",
    "double(freshness_lag_minutes) / 180d",
    "double(duplicate_rate) / 0.02d",
    "double(null_rate) / 0.03d",
    "double(record_count_delta) / 0.35d",
)

# Regularization added to each variance, so that a change in a zero-variance metric does not get an infinite score.
RIDGE = 0.01

_FEATURE_INDICES = range(len(FEATURES))


def batch_anomaly_scores(metrics: DataFrame, cutoff: date) -> DataFrame:
    """Score each batch on or after `cutoff` by its squared Mahalanobis distance from its source's baseline batches."""
    features_df = metrics.withColumns(
        {f"x{i}": expr(feature) for i, feature in enumerate(FEATURES)}
    )
    model = _fit_gaussians(
        features_df.filter(is_before_cutoff(cutoff) & is_baseline_batch())
    )
    scored = features_df.filter(~is_before_cutoff(cutoff)).join(model, "source_id")
    # With covariance L L', the squared distance is |z|^2 where L z = x - mean. Solve for z by forward substitution.
    for i in _FEATURE_INDICES:
        solved_terms = "".join(f" - l{i}{k} * z{k}" for k in range(i))
        scored = scored.withColumn(
            f"z{i}", expr(f"(x{i} - mean{i}{solved_terms}) / l{i}{i}")
        )
    score = expr(" + ".join(f"z{i} * z{i}" for i in _FEATURE_INDICES))
    return scored.select(*BATCH_KEY, "training_batches", score.alias("score"))


def _fit_gaussians(training_df: DataFrame) -> DataFrame:
    """Compute each source's means and the Cholesky factor of its covariance, with one column per matrix entry."""
    model = training_df.groupBy("source_id").agg(
        count("*").alias("training_batches"),
        *(avg(f"x{i}").alias(f"mean{i}") for i in _FEATURE_INDICES),
        *((var_pop(f"x{i}") + RIDGE).alias(f"c{i}{i}") for i in _FEATURE_INDICES),
        *(
            covar_pop(f"x{i}", f"x{j}").alias(f"c{i}{j}")
            for i in _FEATURE_INDICES
            for j in range(i)
        ),
    )

    def build_residual_sql(i: int, j: int) -> str:
        return f"c{i}{j}" + "".join(f" - l{i}{k} * l{j}{k}" for k in range(j))

    for j in _FEATURE_INDICES:
        model = model.withColumn(f"l{j}{j}", expr(f"sqrt({build_residual_sql(j, j)})"))
        model = model.withColumns(
            {
                f"l{i}{j}": expr(f"({build_residual_sql(i, j)}) / l{j}{j}")
                for i in _FEATURE_INDICES[j + 1 :]
            }
        )
    return model
