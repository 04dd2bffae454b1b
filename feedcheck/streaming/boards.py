"""Live tables with one row per active source, including sources that never appear in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    max_by,
)
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.operators.calendar import DateRange, active_sources
from feedcheck.operators.marts import health_status, is_critical, is_unresolved
from feedcheck.sources.store import Snapshot, Store
from feedcheck.streaming.sinks import add_missing_keys, upsert_stream, live_table

LIVE_SOURCE_STATUS = live_table(
    "live_source_status",
    {"source_id": "bigint"},
    {
        "last_batch_date": "date",
        "schema_drift_flag": "boolean",
        "open_incidents": "bigint",
        "critical_incidents": "bigint",
        "status": "string",
    },
)

LIVE_DELIVERY_GAPS = live_table(
    "live_delivery_gaps",
    {"source_id": "bigint"},
    {
        "gaps": "array<struct<gap_start:date,gap_end:date,missing_days:bigint,ongoing:boolean>>"
    },
)


def track_source_status(
    metrics: DataFrame, incidents: DataFrame, sources: DataFrame, store: Store
) -> DataStreamWriter:
    """Upsert each active source's health into `LIVE_SOURCE_STATUS`. Each incident must arrive only once."""
    active_ids = active_sources(sources).select("source_id")
    initial_values = {
        "last_batch_date": None,
        "schema_drift_flag": None,
        "open_incidents": 0,
        "critical_incidents": 0,
    }
    defaults = active_ids.withColumns(
        {name: lit(value) for name, value in initial_values.items()}
    )
    add_missing_keys(
        store, LIVE_SOURCE_STATUS, defaults.withColumn("status", health_status())
    )
    updates = (
        metrics.select("source_id", "batch_date", "schema_drift_flag")
        .unionByName(
            incidents.filter(is_unresolved()).select("source_id", "severity"),
            allowMissingColumns=True,
        )
        .groupBy("source_id")
        .agg(
            F.max("batch_date").alias("last_batch_date"),
            max_by("schema_drift_flag", "batch_date").alias("schema_drift_flag"),
            count("severity").alias("open_incidents"),
            count_if(is_critical()).alias("critical_incidents"),
        )
        .join(active_ids, "source_id")
        .withColumn("status", health_status())
    )
    return upsert_stream(updates, store, LIVE_SOURCE_STATUS)


def track_delivery_gaps(
    headers: DataFrame, sources: DataFrame, period: DateRange, store: Store
) -> DataStreamWriter:
    """Upsert each active source's date ranges without deliveries in `period` into `LIVE_DELIVERY_GAPS`.

    A source's gaps are stored in one row, so a late header can shorten, split or remove them in one update.
    """
    active_ids = active_sources(sources).select("source_id")
    empty_dates = array().cast("array<date>")
    add_missing_keys(
        store,
        LIVE_DELIVERY_GAPS,
        active_ids.withColumn("gaps", period.gaps(empty_dates)),
    )
    updates = (
        period.restrict(headers)
        .groupBy("source_id")
        .agg(collect_set("batch_date").alias("covered"))
        .join(active_ids, "source_id")
        .withColumn("gaps", period.gaps(col("covered")))
    )
    return upsert_stream(updates, store, LIVE_DELIVERY_GAPS)


def read_delivery_gaps(snapshot: Snapshot) -> DataFrame:
    """Return one row per current delivery gap. An `ongoing` gap extends to the end of the period."""
    return snapshot.read(LIVE_DELIVERY_GAPS).select("source_id", inline("gaps"))
