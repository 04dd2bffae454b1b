"""Queries that validate deliveries, compute quality metrics and evaluate them against thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, trunc

from feedcheck.operators import admission, calendar, metrics, rules
from feedcheck.operators.calendar import DateRange
from feedcheck.operators.ranking import with_row_number
from feedcheck.queries.defaults import RUN_PERIOD
from feedcheck.queries.inputs import read
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_METRICS,
    INCIDENT_KEY,
)
from feedcheck.thresholds import DRIFT, FAILED_JOBS, GRADED_RULES

ORDER_LINE_COLUMNS = metrics.MetricColumns(
    identity=("l_orderkey", "l_linenumber"),
    critical=("l_orderkey", "l_linenumber", "l_partkey"),
    other=("l_extendedprice", "l_linestatus"),
)


def active_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active sources with a row number ordered by source ID."""
    return with_row_number(
        calendar.active_sources(*read(spark, data_dir, DATA_SOURCES)), ["source_id"]
    )


def backfill_grid(
    spark: SparkSession, data_dir: str, period: DateRange = RUN_PERIOD
) -> DataFrame:
    """Return every expected batch in `period` with its delivery attempt count."""
    return calendar.backfill_grid(
        *read(spark, data_dir, DATA_SOURCES, DELIVERIES), period
    )


def lost_batches(
    spark: SparkSession, data_dir: str, period: DateRange = RUN_PERIOD
) -> DataFrame:
    """Find expected batches that were never delivered or had only invalid deliveries, and so raise no incident."""
    return calendar.find_missing_batches(
        *read(spark, data_dir, DATA_SOURCES, DELIVERIES, DELIVERED_RECORDS), period
    )


def admit_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each delivery as accepted for loading or give its rejection reason."""
    return admission.classify_deliveries(
        *read(spark, data_dir, DELIVERIES, DELIVERED_RECORDS, DATA_SOURCES)
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven quality metrics for every delivery from a registered source."""
    deliveries, records, sources = read(
        spark, data_dir, DELIVERIES, DELIVERED_RECORDS, DATA_SOURCES
    )
    metrics.require_expected_volumes(sources)
    return metrics.quality_metrics(deliveries, records, sources)


def _select_metric(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    # Catalyst prunes the columns, aggregates and joins that only the other metrics need.
    return quality_metrics(spark, data_dir).select("delivery_id", *BATCH_KEY, column)


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's record count, or 0 if it is empty."""
    return _select_metric(spark, data_dir, "total_records")


def completeness_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's fraction of non-null record ID, event timestamp and customer ID values."""
    return _select_metric(spark, data_dir, "completeness_rate")


def null_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's fraction of missing values across all fields except the payload."""
    return _select_metric(spark, data_dir, "null_rate")


def duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's fraction of duplicate records, based on record ID."""
    return _select_metric(spark, data_dir, "duplicate_rate")


def freshness_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lag in minutes between each delivery's latest event and its receipt."""
    return _select_metric(spark, data_dir, "freshness_lag_minutes")


def record_count_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed relative deviation of each delivery's record count from its source's expected volume."""
    return _select_metric(spark, data_dir, "record_count_delta")


def schema_drift_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each delivery's declared schema hash differs from the expected hash."""
    return _select_metric(spark, data_dir, "schema_drift_flag")


def failed_jobs_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1 for each delivery whose job failed, and 0 otherwise."""
    return _select_metric(spark, data_dir, "failed_jobs_count")


def table_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completeness, null and duplicate rates by ship month for `lineitem`, a non-feed table."""
    order_lines = spark.read.parquet(f"{data_dir}/lineitem.parquet")
    lines_with_month = order_lines.withColumn(
        "batch_month", trunc("l_shipdate", "month")
    )
    monthly_rates = metrics.table_quality_metrics(
        lines_with_month, ["batch_month"], ORDER_LINE_COLUMNS
    )
    return monthly_rates.withColumn(
        "batch_month", coalesce(date_format("batch_month", "yyyy-MM"), lit("none"))
    )


def classify_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored values of the five graded metrics with their severity and breached threshold (null if none)."""
    classified = rules.classify_metrics(
        *read(spark, data_dir, DQ_METRICS), rules=GRADED_RULES
    )
    return classified.select(
        *INCIDENT_KEY, "observed", "severity", col("limit").alias("crossed_limit")
    )


def build_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build incidents by applying the current rules to the stored metrics."""
    return rules.build_incidents(*read(spark, data_dir, DQ_METRICS, DATA_SOURCES))


def drift_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build warning incidents for schema drift."""
    return rules.build_incidents(
        *read(spark, data_dir, DQ_METRICS, DATA_SOURCES), rules=[DRIFT]
    )


def failed_job_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build critical incidents for failed jobs."""
    return rules.build_incidents(
        *read(spark, data_dir, DQ_METRICS, DATA_SOURCES), rules=[FAILED_JOBS]
    )


def incident_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification title and details for each breach."""
    return build_incidents(spark, data_dir).select(*INCIDENT_KEY, "title", "details")
