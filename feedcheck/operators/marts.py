"""The three marts on which all reports are built: source status, daily quality and incident summary."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, desc, when, zeroifnull

from feedcheck.operators.ranking import top_per_group
from feedcheck.tables import METRICS
from feedcheck.thresholds import CRITICAL

UNRESOLVED_STATUSES = ("open", "acknowledged")
INCIDENT_STATUSES = (*UNRESOLVED_STATUSES, "resolved")
SOURCE_LABELS = ("source_name", "domain", "owner_team")


def is_unresolved() -> Column:
    """Return whether an incident is unresolved, based on its status and ignoring `resolved_at`."""
    return col("status").isin(*UNRESOLVED_STATUSES)


def is_critical() -> Column:
    """Return whether an incident's severity is exactly 'critical'."""
    return col("severity") == CRITICAL


def health_status() -> Column:
    """Derive a source's health status from its latest metric row and unresolved incident counts."""
    return (
        when(col("last_batch_date").isNull(), "no_data")
        .when(col("critical_incidents") > 0, "critical")
        .when((col("open_incidents") > 0) | col("schema_drift_flag"), "warning")
        .otherwise("healthy")
    )


def latest_metric_rows(metrics: DataFrame) -> DataFrame:
    """Return the metric row with the latest batch date for each source."""
    return top_per_group(
        metrics, ["source_id"], [desc("batch_date"), desc("calculated_at")]
    )


def open_incident_counts(incidents: DataFrame) -> DataFrame:
    """Count each source's unresolved incidents across all dates, and how many of them are critical."""
    return (
        incidents.filter(is_unresolved())
        .groupBy("source_id")
        .agg(
            count("*").alias("open_incidents"),
            count_if(is_critical()).alias("critical_incidents"),
        )
    )


def source_status(
    sources: DataFrame, metrics: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Return each active source with its latest metrics, unresolved incident count and health status.

    Incidents never expire, so a single old one keeps a source unhealthy until someone resolves it.
    """
    latest_metrics = latest_metric_rows(metrics).withColumnRenamed(
        "batch_date", "last_batch_date"
    )
    return (
        sources.filter("is_active")
        .join(latest_metrics, "source_id", "left")
        .join(open_incident_counts(incidents), "source_id", "left")
        .select(
            "source_id",
            *SOURCE_LABELS,
            "last_batch_date",
            health_status().alias("status"),
            *METRICS,
            zeroifnull("open_incidents").alias("open_incidents"),
        )
    )


def daily_quality(
    metrics: DataFrame, sources: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the metric rows of registered sources, active or not, with source labels and any `extra_columns`."""
    return metrics.join(sources, "source_id").select(
        col("batch_date").alias("metric_date"),
        *SOURCE_LABELS,
        *METRICS,
        "total_records",
        "calculated_at",
        *extra_columns,
    )


def incident_summary(incidents: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the incidents of registered sources, active or not, with source labels."""
    return incidents.join(sources, "source_id").select(
        "incident_id",
        "batch_date",
        *SOURCE_LABELS,
        "metric_name",
        "metric_value",
        "threshold_value",
        "severity",
        "status",
        "title",
        "details",
        "opened_at",
        "resolved_at",
    )
