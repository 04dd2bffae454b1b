"""Aggregate historical metrics by owner, by month and over a rolling week."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    row_number,
    trunc,
    when,
    zeroifnull,
)

from feedcheck.functions.numbers import P95, quantile_rank, safe_divide
from feedcheck.functions.windows import WEEK_DAYS, date_range_window
from feedcheck.operators.marts import open_incident_counts
from feedcheck.operators.metrics import NO_EVENT_TIME_LAG, RATE_SCALE
from feedcheck.tables import BATCH_KEY

WEIGHTED_RATES = ("completeness_rate", "null_rate", "duplicate_rate")
_RATE_UNITS = 10**RATE_SCALE


def freshness_lag_or_null() -> Column:
    """Return a metric row's freshness lag, or null if its batch had no event time."""
    return when(
        col("freshness_lag_minutes") != NO_EVENT_TIME_LAG, col("freshness_lag_minutes")
    )


def owner_scorecard(
    sources: DataFrame, metrics: DataFrame, incidents: DataFrame
) -> DataFrame:
    """Aggregate batch counts, record-weighted rates and unresolved incidents per team, per domain and overall."""
    count_aggs = {
        "batches": F.count("*"),
        "records": F.sum("total_records"),
        "failed_batches": count_if(col("failed_jobs_count") > 0),
        "drifted_batches": count_if("schema_drift_flag"),
    }
    source_totals = metrics.groupBy("source_id").agg(
        *(count.alias(name) for name, count in count_aggs.items()),
        *(F.sum(_weighted_rate(rate)).alias(rate) for rate in WEIGHTED_RATES),
    )
    groups = expr(
        "stack(3, 'team', owner_team, 'domain', domain, 'all', 'all') as (scope, group_name)"
    )
    return (
        sources.join(source_totals, "source_id", "left")
        .join(open_incident_counts(incidents), "source_id", "left")
        .select("*", groups)
        .groupBy("scope", "group_name")
        .agg(
            F.count("*").alias("sources"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_aggs),
            *(
                _weighted_mean(F.sum(rate), F.sum("records")).alias(rate)
                for rate in WEIGHTED_RATES
            ),
            zeroifnull(F.sum("open_incidents")).alias("open_incidents"),
        )
    )


def freshness_sla_report(metrics: DataFrame, sources: DataFrame) -> DataFrame:
    """Report each source's monthly compliance with its freshness SLA, along with its p95 and maximum lag."""
    month_window = Window.partitionBy("source_id", "month_start").orderBy(
        asc_nulls_last("lag")
    )
    lag_count = F.count("lag").over(
        month_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    batch_count = F.count("*")
    within_sla_count = count_if(col("lag") <= col("freshness_sla_minutes"))
    return (
        metrics.join(sources, "source_id")
        .withColumns(
            {
                "month_start": trunc("batch_date", "month"),
                "lag": freshness_lag_or_null(),
            }
        )
        .withColumn(
            "is_p95", row_number().over(month_window) == quantile_rank(lag_count, P95)
        )
        .groupBy("source_id", "month_start")
        .agg(
            batch_count.alias("batches"),
            (batch_count - F.count("lag")).alias("untimed"),
            within_sla_count.alias("within_sla"),
            (within_sla_count / batch_count).alias("sla_share"),
            F.max(when(col("is_p95"), col("lag"))).alias("p95_lag"),
            F.max("lag").alias("worst_lag"),
        )
    )


def rolling_quality(metrics: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Compute rolling aggregates for each metric row over its source's last `days` calendar days."""
    window = date_range_window(1 - days, 0, "source_id")
    record_count = F.sum("total_records").over(window)
    return metrics.select(
        *BATCH_KEY,
        F.count("*").over(window).alias("batches"),
        record_count.alias("records"),
        F.sum("failed_jobs_count").over(window).alias("failed_jobs"),
        *(
            _weighted_mean(
                F.sum(_weighted_rate(rate)).over(window), record_count
            ).alias(rate)
            for rate in WEIGHTED_RATES
        ),
        F.max(freshness_lag_or_null()).over(window).alias("worst_lag"),
    )


def _weighted_rate(rate: str) -> Column:
    # Scale to integers so that the result does not depend on summation order.
    return F.round(col(rate) * _RATE_UNITS).cast("bigint") * col("total_records")


def _weighted_mean(weighted_sum: Column, record_count: Column) -> Column:
    return safe_divide(weighted_sum, record_count * _RATE_UNITS)
