"""Cluster sources by defect profile, so that sources with similar problems can share a fix."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from feedcheck.operators.rules import severity
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import checkpoint
from feedcheck.thresholds import (
    DEFAULT_THRESHOLDS,
    DRIFT,
    DUPLICATES,
    FAILED_JOBS,
    FRESHNESS,
    NULLS,
    VOLUME,
    Thresholds,
)

DEFECTS = {
    "late_share": FRESHNESS,
    "duplicate_share": DUPLICATES,
    "null_share": NULLS,
    "volume_share": VOLUME,
    "drift_share": DRIFT,
    "failed_share": FAILED_JOBS,
}

_SOURCES_PER_PARTITION = 250_000


def defect_shares(
    metrics: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the fraction of each source's batches affected by each defect in `DEFECTS`."""
    return metrics.groupBy("source_id").agg(
        *(
            (count(severity(rule, thresholds)) / count("*")).alias(name)
            for name, rule in DEFECTS.items()
        )
    )


def source_profiles(
    metrics: DataFrame, num_clusters: int = 4, num_runs: int = 5
) -> DataFrame:
    """Return each source's `defect_shares` and its `cluster_id` from the lowest-cost of `num_runs` k-means runs."""
    shares = checkpoint(defect_shares(metrics))
    source_count, distinct_point_count = shares.agg(
        count("*"), count_distinct(*DEFECTS)
    ).first()
    # Spark's k-means fails if it finds fewer than k centroids. Each initialization step adds at least one.
    k = min(num_clusters, distinct_point_count)
    if k < 2:
        return shares.withColumn("cluster_id", lit(0))
    # k-means samples initial centroids by row position, so partitioning and row order must depend only on the data.
    partitioned = shares.repartition(
        math.ceil(source_count / _SOURCES_PER_PARTITION), "source_id"
    )
    assembler = VectorAssembler(inputCols=list(DEFECTS), outputCol="features")
    features_df = checkpoint(
        assembler.transform(partitioned.sortWithinPartitions("source_id"))
    )
    estimators = (
        KMeans(k=k, initSteps=k, seed=seed, maxIter=100, predictionCol="cluster_id")
        for seed in range(num_runs)
    )
    models = run_concurrently(
        metrics.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    best_model = min(
        models, key=lambda model: round(model.summary.trainingCost / source_count, 9)
    )
    return best_model.transform(features_df).drop("features")
