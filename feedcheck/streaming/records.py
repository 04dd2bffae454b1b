"""Streaming record metrics, available before a delivery is complete.

These jobs measure lateness, so they use no watermarks and never drop late rows. All state comes from
built-in aggregates, so hot keys are partially aggregated in each task before reaching the state store.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.functions.cells import is_missing
from feedcheck.functions.numbers import round_half_even
from feedcheck.functions.times import utc_hour_start
from feedcheck.operators import metrics
from feedcheck.operators.rules import severity
from feedcheck.sources.store import Store
from feedcheck.streaming.sinks import upsert_stream, live_table
from feedcheck.thresholds import DEFAULT_THRESHOLDS, FRESHNESS, Thresholds

LIVE_RECORD_METRICS = live_table(
    "live_record_metrics",
    {"delivery_id": "bigint"},
    {
        "total_records": "bigint",
        "missing_critical": "bigint",
        "missing_measured": "bigint",
        "completeness_rate": "double",
        "null_rate": "double",
    },
)

_MISSING_COUNT_COLUMNS = {
    "missing_ids": "external_record_id",
    "missing_customers": "customer_id",
    "missing_amounts": "amount",
}

LIVE_EVENT_HOURS = live_table(
    "live_event_hours",
    {"source_id": "bigint", "window_start": "timestamp"},
    dict.fromkeys(("records", *_MISSING_COUNT_COLUMNS), "bigint"),
)

LIVE_FRESHNESS = live_table(
    "live_freshness",
    {"delivery_id": "bigint"},
    {
        "newest_event_ts": "timestamp",
        "freshness_lag_minutes": "double",
        "severity": "string",
    },
)


def track_record_metrics(records: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each delivery's unrounded completeness and null rates into `LIVE_RECORD_METRICS`."""
    rates = {
        "completeness_rate": metrics.completeness_rate(),
        "null_rate": metrics.null_rate(),
    }
    updates = (
        records.groupBy("delivery_id")
        .agg(*metrics.cell_counts(records))
        .withColumns(rates)
    )
    return upsert_stream(updates, store, LIVE_RECORD_METRICS)


def track_event_hours(records: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert record and missing-value counts per source and UTC event-time hour into `LIVE_EVENT_HOURS`."""
    updates = (
        records.filter(col("event_ts").isNotNull())
        .groupBy("source_id", utc_hour_start(col("event_ts")).alias("window_start"))
        .agg(
            count("*").alias("records"),
            *(
                count_if(is_missing(records, column)).alias(name)
                for name, column in _MISSING_COUNT_COLUMNS.items()
            ),
        )
    )
    return upsert_stream(updates, store, LIVE_EVENT_HOURS)


def track_freshness(
    headers: DataFrame,
    records: DataFrame,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataStreamWriter:
    """Upsert each header's freshness lag and severity into `LIVE_FRESHNESS`, whichever stream arrives first.

    A union and aggregation keeps two timestamps of state per delivery. A stream-stream join would buffer every record.
    """
    updates = (
        headers.select("delivery_id", "received_at")
        .unionByName(
            records.select("delivery_id", "event_ts"), allowMissingColumns=True
        )
        .groupBy("delivery_id")
        .agg(
            F.max("received_at").alias("received_at"),
            F.max("event_ts").alias("newest_event_ts"),
        )
        .filter(col("received_at").isNotNull())
        .withColumn("lag", metrics.freshness_lag())
        .withColumn(
            "freshness_lag_minutes", round_half_even(col("lag"), metrics.LAG_SCALE)
        )
        .withColumn("severity", severity(FRESHNESS, thresholds))
    )
    return upsert_stream(updates, store, LIVE_FRESHNESS)
