"""Reports for dashboards and analysts. The `status`, `quality` and `summary` parameters are the three marts."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    rint,
    zeroifnull,
)

from feedcheck.operators import marts
from feedcheck.operators.metrics import schema_drift
from feedcheck.operators.ranking import top_per_group, with_row_number
from feedcheck.tables import METRICS
from feedcheck.thresholds import GRADED_RULES

LOOKBACK_DAYS = 60
TREND_ROWS = 14
RECENT_INCIDENTS_LIMIT = 200

# Display labels for the health statuses, most urgent first.
STATUS_LABELS = {
    "critical": "Critical",
    "warning": "Warning",
    "no_data": "No data",
    "healthy": "Healthy",
}
STATUS_FILTERS = ("all", *marts.INCIDENT_STATUSES)
CHART_METRICS = tuple(metric for metric in METRICS if metric != "schema_drift_flag")
PANEL_METRICS = ("completeness_rate", "duplicate_rate")
RATIO_METRICS = (
    "completeness_rate",
    "duplicate_rate",
    "null_rate",
    "record_count_delta",
)


def status_board(status: DataFrame) -> DataFrame:
    """Build the operations table of source health, numbered alphabetically by status and then by source name."""
    graded_metrics = (rule.metric for rule in GRADED_RULES)
    board = status.select(
        *marts.SOURCE_LABELS, "status", *graded_metrics, "open_incidents"
    )
    return with_row_number(board, ["status", "source_name"])


def status_report(status: DataFrame) -> DataFrame:
    """Format source health for display, with status labels and ratios rounded to three decimal places."""
    rounded_ratios = {
        name: rint(col(name).cast("double") * 1000) / 1000 for name in RATIO_METRICS
    }
    return (
        status.drop("source_id")
        .withColumns(rounded_ratios)
        .replace(STATUS_LABELS, subset=["status"])
    )


def triage_order(status: DataFrame) -> DataFrame:
    """Rank sources for the daily review in two ways: by status urgency and alphabetically by status."""
    tiebreakers = [desc("open_incidents"), "source_name"]
    urgency = array_position(lit(list(STATUS_LABELS)), col("status"))
    ranked_by_text = with_row_number(status, ["status", *tiebreakers], "text_position")
    ranked_by_urgency = with_row_number(
        ranked_by_text, [urgency, *tiebreakers], "priority_position"
    )
    return ranked_by_urgency.select(
        *status.columns, "priority_position", "text_position"
    )


def status_kpis(status: DataFrame) -> DataFrame:
    """Return a single row of KPIs for the active sources."""
    return status.agg(
        count("*").alias("sources"),
        count_if(col("status") == "critical").alias("critical_sources"),
        count_if(col("status") == "warning").alias("warning_sources"),
        zeroifnull(F.sum("open_incidents")).alias("open_incidents"),
    )


def recent_metrics(
    metrics: DataFrame, today: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return metric rows with a batch date on or after `today` minus `lookback_days`."""
    return metrics.filter(col("batch_date") >= today - timedelta(days=lookback_days))


def sort_by_date_and_source(quality: DataFrame) -> DataFrame:
    """Sort daily quality rows by date and then by source name."""
    return quality.orderBy("metric_date", "source_name")


def latest_snapshot(metrics: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the latest row in `metrics` for each registered source."""
    latest = marts.daily_quality(marts.latest_metric_rows(metrics), sources)
    return latest.select("source_name", "metric_date", *METRICS, "total_records")


def reporting_sources(metrics: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the names of the sources that appear in `metrics`, numbered alphabetically."""
    sources_with_metrics = sources.join(
        metrics.select("source_id").distinct(), "source_id", "left_semi"
    )
    return with_row_number(
        sources_with_metrics.select("source_name").distinct(), ["source_name"]
    )


def source_trend(
    metrics: DataFrame, sources: DataFrame, limit: int = TREND_ROWS
) -> DataFrame:
    """Return each source's latest `limit` metric rows, regardless of age, numbered newest first."""
    latest_metrics = top_per_group(
        metrics, ["source_id"], [desc("batch_date")], limit, "position"
    )
    return marts.daily_quality(latest_metrics, sources, "position")


def metric_series(
    quality: DataFrame, metric_names: Sequence[str] = CHART_METRICS
) -> DataFrame:
    """Unpivot metrics for charting into one row per source, metric and date, with the value as a double."""
    unknown_metrics = sorted(set(metric_names) - set(METRICS))
    if unknown_metrics:
        raise ValueError(
            f"unknown metrics {unknown_metrics}; choose from {list(METRICS)}"
        )
    wide_df = quality.withColumns(
        {name: col(name).cast("double") for name in metric_names}
    )
    points = wide_df.unpivot(
        ["source_name", "metric_date"], list(metric_names), "metric_name", "value"
    )
    return points.select("source_name", "metric_name", "metric_date", "value")


def panel_series(
    quality: DataFrame, metric_names: Sequence[str] = PANEL_METRICS
) -> DataFrame:
    """Return time-ordered points in the format time-series panels expect. `metric` labels each series by source."""
    points = metric_series(quality, metric_names).select(
        col("metric_name").alias("panel"),
        col("metric_date").cast("timestamp_ntz").alias("time"),
        col("source_name").alias("metric"),
        "value",
    )
    return points.orderBy("time", "metric")


def open_incident_total(incidents: DataFrame) -> DataFrame:
    """Return a single row counting all unresolved incidents, including those of inactive and unknown sources."""
    return incidents.filter(marts.is_unresolved()).agg(
        count("*").alias("open_incidents")
    )


def get_latest_incidents(
    summary: DataFrame, limit: int = RECENT_INCIDENTS_LIMIT
) -> DataFrame:
    """Return the most recently opened incidents. Each task keeps only its top `limit` rows, avoiding a full sort."""
    return summary.orderBy(*_newest_first()).limit(limit)


def recent_incidents(
    summary: DataFrame, limit: int | None = RECENT_INCIDENTS_LIMIT
) -> DataFrame:
    """Return the result of `get_latest_incidents`, or all incidents if `limit` is None, numbered newest first."""
    return with_row_number(
        summary if limit is None else get_latest_incidents(summary, limit),
        _newest_first(),
    )


def incidents_by_status(
    summary: DataFrame, status_filters: Sequence[str] = STATUS_FILTERS
) -> DataFrame:
    """Return one row per incident and matching `status_filter`. The 'all' filter matches any status."""
    status_filter = col("status_filter")
    return summary.select(
        explode(lit(list(status_filters))).alias("status_filter"),
        "opened_at",
        "batch_date",
        "source_name",
        "severity",
        "status",
        "metric_name",
        "metric_value",
        "threshold_value",
        "title",
    ).filter((status_filter == "all") | (status_filter == col("status")))


def open_incident_queue(summary: DataFrame) -> DataFrame:
    """Return all unresolved incidents, numbered alphabetically by severity ('critical' first), then newest first."""
    return with_row_number(
        summary.filter(marts.is_unresolved()), ["severity", *_newest_first()]
    )


def batch_audit(headers: DataFrame, sources: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return stored batch headers with their source name, schema drift flag and job outcome, newest first."""
    job_outcomes = jobs.select(
        "job_id", col("status").alias("job_status"), "error_message"
    )
    return (
        headers.withColumn("schema_drift", schema_drift())
        .join(job_outcomes, "job_id")
        .join(sources.select("source_id", "source_name"), "source_id")
        .select(
            "source_name",
            "batch_date",
            "received_at",
            "schema_version",
            "schema_drift",
            "row_count",
            "job_status",
            "error_message",
        )
        .orderBy(desc("batch_date"), "source_name")
    )


def _newest_first() -> list[Column]:
    # Incidents from the same run share an opened_at, so use the id as a tiebreaker.
    return [desc("opened_at"), desc("incident_id")]
