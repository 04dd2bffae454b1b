"""Queries for the data marts and the dashboard tables and time series derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedcheck.operators import marts, reports
from feedcheck.plans import serving
from feedcheck.queries.defaults import TODAY
from feedcheck.queries.inputs import read
from feedcheck.sources.folder import open_tables
from feedcheck.sources.scratch import create_scratch_dir
from feedcheck.tables import (
    DATA_SOURCES,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    RAW_BATCHES,
)

RECENT_QUALITY_STATEMENT = (
    "select * from mart_daily_quality where metric_date >= date_sub(:today, :days)"
)


def mart_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of each active source's latest metrics, unresolved incidents and health status."""
    return serving.publish_mart(open_tables(spark, data_dir), "mart_source_status")


def mart_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of the full metric history joined with source metadata."""
    return serving.publish_mart(open_tables(spark, data_dir), "mart_daily_quality")


def mart_incident_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a view of all incidents joined with source metadata."""
    return serving.publish_mart(open_tables(spark, data_dir), "mart_incident_summary")


def sql_query(
    spark: SparkSession, data_dir: str, today: date = TODAY, days: int = 7
) -> DataFrame:
    """Query daily quality metrics for the last `days` days using SQL with named parameters."""
    return serving.run_sql(
        open_tables(spark, data_dir),
        RECENT_QUALITY_STATEMENT,
        {"today": today, "days": days},
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write the dashboard extracts to the scratch directory and return the four dashboard KPIs."""
    return serving.refresh_dashboard(
        open_tables(spark, data_dir), create_scratch_dir(spark, "dashboard"), today
    )


def status_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four dashboard KPIs without writing extracts."""
    return reports.status_kpis(serving.source_status(open_tables(spark, data_dir)))


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source health table for operations, ranked by status and name."""
    return reports.status_board(serving.source_status(open_tables(spark, data_dir)))


def status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source health with display labels and rounded ratios."""
    return reports.status_report(serving.source_status(open_tables(spark, data_dir)))


def triage_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sources by priority for daily triage."""
    return reports.triage_order(serving.source_status(open_tables(spark, data_dir)))


def recent_quality(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return daily quality metrics for the last 60 days, sorted by date and source."""
    return reports.sort_by_date_and_source(
        marts.daily_quality(*_recent_history(spark, data_dir, today))
    )


def latest_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the latest metrics for each source that reported in the last 60 days."""
    return reports.latest_snapshot(*_recent_history(spark, data_dir, today))


def reporting_sources(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the names of the sources that reported in the last 60 days."""
    return reports.reporting_sources(*_recent_history(spark, data_dir, today))


def source_metric_series(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    source_name: str | None = None,
    metrics: Sequence[str] = reports.CHART_METRICS,
) -> DataFrame:
    """Return metric time series over the last 60 days for `source_name`, or for all sources if omitted."""
    metrics_df, sources_df = _recent_history(spark, data_dir, today)
    return reports.metric_series(
        marts.daily_quality(
            metrics_df, _filter_by_source_name(sources_df, source_name)
        ),
        metrics,
    )


def metric_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full completeness and duplicate rate time series for all sources."""
    return reports.panel_series(serving.daily_quality(open_tables(spark, data_dir)))


def source_trend(
    spark: SparkSession, data_dir: str, source_name: str | None = None
) -> DataFrame:
    """Return the latest 14 metric rows per source, optionally filtered by `source_name`."""
    metrics_df, sources_df = read(spark, data_dir, DQ_METRICS, DATA_SOURCES)
    return reports.source_trend(
        metrics_df, _filter_by_source_name(sources_df, source_name)
    )


def open_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and critical counts of unresolved incidents per source."""
    return marts.open_incident_counts(*read(spark, data_dir, DQ_INCIDENTS))


def open_incident_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved incidents across all sources."""
    return reports.open_incident_total(*read(spark, data_dir, DQ_INCIDENTS))


def recent_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 200 most recently opened incidents."""
    return reports.recent_incidents(
        serving.incident_summary(open_tables(spark, data_dir))
    )


def incidents_by_status(
    spark: SparkSession, data_dir: str, choices: Sequence[str] = reports.STATUS_FILTERS
) -> DataFrame:
    """Apply each dashboard status filter in `choices` to the latest 200 incidents."""
    latest_df = reports.get_latest_incidents(
        serving.incident_summary(open_tables(spark, data_dir))
    )
    return reports.incidents_by_status(latest_df, choices)


def open_incident_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unresolved incidents as a work queue: critical first, then most recent."""
    return reports.open_incident_queue(
        serving.incident_summary(open_tables(spark, data_dir))
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored batch headers with their source, schema drift flag and job status, newest first."""
    return reports.batch_audit(
        *read(spark, data_dir, RAW_BATCHES, DATA_SOURCES, INGESTION_JOBS)
    )


def _recent_history(
    spark: SparkSession, data_dir: str, today: date
) -> tuple[DataFrame, DataFrame]:
    metrics_df, sources_df = read(spark, data_dir, DQ_METRICS, DATA_SOURCES)
    return reports.recent_metrics(metrics_df, today), sources_df


def _filter_by_source_name(sources: DataFrame, source_name: str | None) -> DataFrame:
    return (
        sources
        if source_name is None
        else sources.filter(col("source_name") == source_name)
    )
