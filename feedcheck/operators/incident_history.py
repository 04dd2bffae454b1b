"""Incident lifecycle analysis: occurrence, duration and resolution.

A source has at most one incident per metric and date, so window partitions by source and metric are
bounded by the number of dates. A team's incidents are unbounded and never go into one window partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    dense_rank,
    desc,
    explode,
    greatest,
    lag,
    lead,
    sequence,
    sort_array,
    unix_date,
    when,
)

from feedcheck.functions.numbers import MEDIAN, P90
from feedcheck.functions.times import minutes_between, utc_date
from feedcheck.operators.marts import INCIDENT_STATUSES, is_critical, is_unresolved
from feedcheck.operators.ranking import exact_quantiles
from feedcheck.operators.rules import explode_rules, severity
from feedcheck.sources.scratch import checkpoint
from feedcheck.tables import BATCH_KEY, INCIDENT_KEY
from feedcheck.thresholds import DEFAULT_THRESHOLDS, RULES, Thresholds


def build_incident_episodes(incidents: DataFrame) -> DataFrame:
    """Group incidents on consecutive dates into episodes, per source and metric."""
    # Gaps and islands: date minus rank is constant across consecutive dates, so it identifies the episode.
    rank = dense_rank().over(
        Window.partitionBy("source_id", "metric_name").orderBy("batch_date")
    )
    return (
        incidents.withColumn("episode", unix_date("batch_date") - rank)
        .groupBy("source_id", "metric_name", "episode")
        .agg(
            F.min("batch_date").alias("start_date"),
            F.max("batch_date").alias("end_date"),
            count("*").alias("days"),
            count_if(is_critical()).alias("critical_days"),
            count_if(is_unresolved()).alias("open_days"),
        )
        .drop("episode")
    )


def incident_resolution_times(summary: DataFrame) -> DataFrame:
    """Compute the mean, median and 90th percentile of minutes to resolution, per team and severity.

    Durations include only currently resolved incidents with `resolved_at` at or after `opened_at`.
    """
    group_cols = ["owner_team", "severity"]
    has_valid_duration = (col("status") == "resolved") & (
        col("resolved_at") >= col("opened_at")
    )
    minutes = when(
        has_valid_duration, minutes_between(col("opened_at"), col("resolved_at"))
    )
    durations = summary.select(*group_cols, minutes.alias("minutes"))
    stats = durations.groupBy(*group_cols).agg(
        count("*").alias("incidents"),
        count("minutes").alias("timed_incidents"),
        avg("minutes").alias("mean_minutes"),
    )
    quantiles = exact_quantiles(
        durations, group_cols, "minutes", {"median_minutes": MEDIAN, "p90_minutes": P90}
    )
    return stats.join(quantiles, group_cols, "left")


def incident_backlog(summary: DataFrame) -> DataFrame:
    """Count each team's opened, closed and unresolved incidents for every UTC date in the history."""
    key_cols = ["owner_team", "report_date"]
    aggs = (F.sum(name).alias(name) for name in ("opened", "closed"))
    daily_counts = checkpoint(
        _open_close_events(summary, "owner_team").groupBy(*key_cols).agg(*aggs)
    )
    all_dates = daily_counts.agg(
        sequence(F.min("report_date"), F.max("report_date"))
    ).scalar()
    teams = daily_counts.select("owner_team").distinct().withColumn("dates", all_dates)
    cumulative_window = Window.partitionBy("owner_team").orderBy("report_date")
    return (
        teams.select("owner_team", explode("dates").alias("report_date"))
        .join(daily_counts, key_cols, "left")
        .fillna(0)
        .withColumn(
            "backlog", F.sum(col("opened") - col("closed")).over(cumulative_window)
        )
    )


def find_unhealthy_periods(incidents: DataFrame) -> DataFrame:
    """Return the UTC date ranges in which a source had unresolved incidents at end of day, by highest severity.

    The status mart holds only the current status, so this rebuilds its history from incident open and
    close events. `end_date` is the last day of the period, or null if it is ongoing.
    """
    date_window = Window.partitionBy("source_id").orderBy("report_date")
    net_change = col("opened") - col("closed")
    unresolved_count, critical_count = (
        F.sum(name).over(date_window) for name in ("change", "critical_change")
    )
    status = (
        when(critical_count > 0, "critical")
        .when(unresolved_count > 0, "warning")
        .otherwise("healthy")
    )
    return (
        _open_close_events(incidents, "source_id", "severity")
        .groupBy("source_id", "report_date")
        .agg(
            F.sum(net_change).alias("change"),
            F.sum(when(is_critical(), net_change)).alias("critical_change"),
        )
        .withColumn("status", status)
        .withColumn("day_before", lag("status", 1, "healthy").over(date_window))
        .filter(col("status") != col("day_before"))
        .withColumn("end_date", date_sub(lead("report_date").over(date_window), 1))
        .filter(col("status") != "healthy")
        .select(
            "source_id", "status", col("report_date").alias("start_date"), "end_date"
        )
    )


def recovered_incidents(
    incidents: DataFrame,
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return unresolved incidents whose metric passes its rule in the source's latest batch.

    These are candidates for resolution. Each row has the start and length of the passing streak,
    counting only batches on or after the incident's date.
    """
    latest_first_window = Window.partitionBy("source_id").orderBy(desc("batch_date"))
    streak_flags = {
        rule.metric: count(severity(rule, thresholds)).over(latest_first_window) == 0
        for rule in RULES
    }
    passing_batches = (
        metrics.select(
            *BATCH_KEY, *(flag.alias(metric) for metric, flag in streak_flags.items())
        )
        .select(*BATCH_KEY, explode_rules(RULES, clean=lambda rule: col(rule.metric)))
        .filter("clean")
        .select(*INCIDENT_KEY, col("batch_date").alias("clean_date"))
    )
    # Use a union and a window, since a join would fan out each incident to every later passing batch.
    on_or_after_window = Window.partitionBy("source_id", "metric_name").orderBy(
        desc("batch_date")
    )
    return (
        incidents.filter(is_unresolved())
        .select("incident_id", *INCIDENT_KEY)
        .unionByName(passing_batches, allowMissingColumns=True)
        .select(
            "incident_id",
            *INCIDENT_KEY,
            F.min("clean_date").over(on_or_after_window).alias("clean_since"),
            count("clean_date").over(on_or_after_window).alias("clean_batches"),
        )
        .dropna(subset=["incident_id", "clean_since"])
    )


def incident_cooccurrence(incidents: DataFrame) -> DataFrame:
    """Compute batch counts and Jaccard similarity for each pair of metrics with incidents on the same batch.

    Batches are pre-aggregated by their set of metrics. Seven rules give only 127 such sets, so
    pairs are generated per set rather than per batch.
    """
    metric_sets = (
        incidents.groupBy(*BATCH_KEY)
        .agg(sort_array(collect_set("metric_name")).alias("metrics"))
        .groupBy("metrics")
        .agg(count("*").alias("batches"))
    )

    def count_batches_by_metric(side: str) -> DataFrame:
        exploded = metric_sets.select(
            explode("metrics").alias(f"metric_{side}"), "batches"
        )
        return exploded.groupBy(f"metric_{side}").agg(
            F.sum("batches").alias(f"batches_{side}")
        )

    union_size = col("batches_a") + col("batches_b") - col("batches_both")
    return (
        metric_sets.withColumn("metric_a", explode("metrics"))
        .withColumn(
            "metric_b",
            explode(F.filter("metrics", lambda name: name > col("metric_a"))),
        )
        .groupBy("metric_a", "metric_b")
        .agg(F.sum("batches").alias("batches_both"))
        .join(count_batches_by_metric("a"), "metric_a")
        .join(count_batches_by_metric("b"), "metric_b")
        .select("metric_a", "metric_b", "batches_a", "batches_b", "batches_both")
        .withColumn("overlap", col("batches_both") / union_size)
    )


def _open_close_events(incidents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per open or close event, with its `report_date`.

    Close dates are clamped to be no earlier than the open date.
    """
    opened_on = utc_date(col("opened_at"))
    closed_on = when(
        col("status") == "resolved", greatest(opened_on, utc_date(col("resolved_at")))
    )
    return (
        incidents.filter(col("status").isin(*INCIDENT_STATUSES))
        .withColumns({"opened_on": opened_on, "closed_on": closed_on})
        .selectExpr(
            *passthrough_cols,
            "stack(2, opened_on, 1, 0, closed_on, 0, 1) as (report_date, opened, closed)",
        )
        .dropna(subset=["report_date"])
    )
