"""Queries that fit models to historical data. Those with a `cutoff` are evaluated on batches on or after it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedcheck.models import anomalies, clusters, limits, risks, root_causes, volumes
from feedcheck.queries.defaults import TRAINING_CUTOFF
from feedcheck.queries.inputs import read
from feedcheck.tables import (
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_METRICS,
    INGESTION_JOBS,
)


def recalibrate_expected_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-estimate each source's expected daily volume from its history, excluding outliers."""
    return volumes.recalibrate_expected_volume(
        *read(spark, data_dir, DQ_METRICS, DATA_SOURCES)
    )


def volume_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each source's volume history at sustained level shifts."""
    return volumes.volume_change_points(*read(spark, data_dir, DQ_METRICS))


def volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each batch's volume from its source's level and weekly seasonality, alongside the actual volume."""
    return volumes.volume_forecast(*read(spark, data_dir, DQ_METRICS), cutoff)


def failure_risk(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each load's failure probability from prior data, alongside the actual outcome."""
    return risks.failure_risk(*read(spark, data_dir, DQ_METRICS), cutoff)


def learned_thresholds(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Learn warning and critical thresholds from each source's history and count breaches in the holdout set."""
    return limits.learn_thresholds(*read(spark, data_dir, DQ_METRICS), cutoff)


def batch_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Compute a multivariate anomaly score for each batch's metrics, relative to its source."""
    return anomalies.batch_anomaly_scores(*read(spark, data_dir, DQ_METRICS), cutoff)


def source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources into four clusters by their typical data quality issues."""
    return clusters.source_profiles(*read(spark, data_dir, DQ_METRICS))


def incident_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate root causes for each breach in the pending deliveries, most likely first."""
    input_dfs = read(
        spark,
        data_dir,
        DELIVERIES,
        DELIVERED_RECORDS,
        DATA_SOURCES,
        DQ_METRICS,
        INGESTION_JOBS,
    )
    return root_causes.incident_root_causes(*input_dfs)
