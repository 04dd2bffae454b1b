"""Queries that incrementally replay full tables through the streaming jobs and read back their output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from feedcheck.operators.calendar import DateRange
from feedcheck.operators.metrics import RECORD_COLUMNS
from feedcheck.plans.loading import read_metrics_with_oversized
from feedcheck.queries.defaults import RUN_TIMESTAMP, RUN_PERIOD
from feedcheck.queries.inputs import read, scratch_store
from feedcheck.sources.folder import Folder
from feedcheck.streaming import boards, duplicates, feeds, loading, records
from feedcheck.streaming.replay import StreamReplayer
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    FEED_LINES,
    FEED_RECORDS,
    METRICS,
    QUARANTINED_LINES,
    RAW_BATCHES,
)


def stream_delivery_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Load deliveries as their headers arrive and return each batch's metrics and delivery ID."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir, DATA_SOURCES)
    replayer.folder.check(DELIVERED_RECORDS)
    records_path = replayer.folder.path(DELIVERED_RECORDS)
    replayer.run(
        loading.load_deliveries(
            replayer.stream(DELIVERIES), records_path, store, now=now
        )
    )
    snapshot = store.snapshot()
    metrics_df = read_metrics_with_oversized(snapshot).join(
        snapshot.read(RAW_BATCHES), list(BATCH_KEY)
    )
    return metrics_df.select(*BATCH_KEY, "delivery_id", *METRICS, "total_records")


def stream_incidents(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Apply the current rules to the metrics stream and return the updated incident table."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir, DATA_SOURCES, DQ_INCIDENTS)
    replayer.run(loading.raise_incidents(replayer.stream(DQ_METRICS), store, now=now))
    return store.read(DQ_INCIDENTS).drop("incident_id", "details")


def stream_feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stream of raw lines and count the valid and quarantined lines written per batch."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    replayer.run(feeds.validate_feed(replayer.stream(FEED_LINES), store))
    valid_df = store.read(FEED_RECORDS).select(
        *BATCH_KEY, "event_ts", lit(True).alias("valid")
    )
    quarantined_df = store.read(QUARANTINED_LINES).select(
        *BATCH_KEY, lit(False).alias("valid")
    )
    return (
        valid_df.unionByName(quarantined_df, allowMissingColumns=True)
        .groupBy(*BATCH_KEY)
        .agg(
            count_if("valid").alias("valid_lines"),
            count_if(~col("valid")).alias("quarantined_lines"),
            F.max("event_ts").alias("newest_event_ts"),
        )
    )


def stream_record_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each delivery's completeness and null rate from the record stream."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    record_stream = replayer.stream(
        DELIVERED_RECORDS, ["delivery_id", *RECORD_COLUMNS.measured]
    )
    replayer.run(records.track_record_metrics(record_stream, store))
    return store.read(records.LIVE_RECORD_METRICS).drop("version")


def stream_event_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and missing values per source in hourly event-time windows, updating them for late data."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    record_stream = replayer.stream(
        DELIVERED_RECORDS, ["source_id", *RECORD_COLUMNS.critical, "amount"]
    )
    replayer.run(records.track_event_hours(record_stream, store))
    return store.read(records.LIVE_EVENT_HOURS).drop("version")


def stream_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each delivery's freshness lag and severity from separate header and record streams."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    header_stream = replayer.stream(DELIVERIES, ["delivery_id", "received_at"])
    record_stream = replayer.stream(DELIVERED_RECORDS, ["delivery_id", "event_ts"])
    replayer.run(records.track_freshness(header_stream, record_stream, store))
    return store.read(records.LIVE_FRESHNESS).drop("version")


def stream_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicate IDs as records arrive and return each delivery's duplicate rate."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    replayer.run(
        duplicates.flag_duplicate_ids(replayer.stream(DELIVERED_RECORDS), store)
    )
    return duplicates.compute_duplicate_rates(store.snapshot())


def stream_source_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live source health from the metric and incident streams."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    metric_stream = replayer.stream(DQ_METRICS, [*BATCH_KEY, "schema_drift_flag"])
    incident_stream = replayer.stream(DQ_INCIDENTS, ["source_id", "severity", "status"])
    replayer.run(
        boards.track_source_status(
            metric_stream, incident_stream, *read(spark, data_dir, DATA_SOURCES), store
        )
    )
    return store.read(boards.LIVE_SOURCE_STATUS).drop("version")


def stream_delivery_gaps(
    spark: SparkSession, data_dir: str, period: DateRange = RUN_PERIOD
) -> DataFrame:
    """Find date ranges with no deliveries for each active source, using the header stream."""
    replayer = StreamReplayer(Folder(spark, data_dir))
    store = scratch_store(spark, data_dir)
    header_stream = replayer.stream(DELIVERIES, BATCH_KEY)
    replayer.run(
        boards.track_delivery_gaps(
            header_stream, *read(spark, data_dir, DATA_SOURCES), period, store
        )
    )
    return boards.read_delivery_gaps(store.snapshot())
