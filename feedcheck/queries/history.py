"""Historical queries on quality by owner, incidents and job failures."""

from pyspark.sql import DataFrame, SparkSession

from feedcheck.operators import failures, incident_history, trends
from feedcheck.plans.serving import incident_summary
from feedcheck.queries.inputs import read
from feedcheck.sources.folder import open_tables
from feedcheck.tables import DATA_SOURCES, DQ_INCIDENTS, DQ_METRICS, INGESTION_JOBS


def owner_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate quality metrics and unresolved incidents by team, by domain and overall."""
    return trends.owner_scorecard(
        *read(spark, data_dir, DATA_SOURCES, DQ_METRICS, DQ_INCIDENTS)
    )


def freshness_sla_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly freshness SLA compliance for each source."""
    return trends.freshness_sla_report(*read(spark, data_dir, DQ_METRICS, DATA_SOURCES))


def rolling_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each source's metrics over a trailing 7-day window."""
    return trends.rolling_quality(*read(spark, data_dir, DQ_METRICS))


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incidents on consecutive days into episodes per source and metric."""
    return incident_history.build_incident_episodes(
        *read(spark, data_dir, DQ_INCIDENTS)
    )


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize incident resolution times by team and severity."""
    return incident_history.incident_resolution_times(
        incident_summary(open_tables(spark, data_dir))
    )


def incident_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, closed and unresolved incidents per team and day."""
    return incident_history.incident_backlog(
        incident_summary(open_tables(spark, data_dir))
    )


def unhealthy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods when each source was in a warning or critical state."""
    return incident_history.find_unhealthy_periods(*read(spark, data_dir, DQ_INCIDENTS))


def recovered_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved incidents whose metric has since recovered."""
    return incident_history.recovered_incidents(
        *read(spark, data_dir, DQ_INCIDENTS, DQ_METRICS)
    )


def incident_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each pair of rules fires on the same batch."""
    return incident_history.incident_cooccurrence(*read(spark, data_dir, DQ_INCIDENTS))


def error_message_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed jobs by error message template."""
    return failures.count_failures_by_template(*read(spark, data_dir, INGESTION_JOBS))


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of sources that fail together."""
    return failures.shared_outage_groups(*read(spark, data_dir, INGESTION_JOBS))
