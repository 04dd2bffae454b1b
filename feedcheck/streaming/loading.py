"""Streaming versions of the backfill steps.

A rejected micro-batch would be replayed on every restart, so a value that overflows its column does
not fail the query. The column is left null and the value is recorded in `oversized_values`.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators import admission
from feedcheck.operators.ranking import top_per_group
from feedcheck.operators.rules import breaches_any
from feedcheck.plans import loading
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import short_lived_tables
from feedcheck.sources.store import Dates, Store, Transaction
from feedcheck.streaming.sinks import write_micro_batches
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    RAW_BATCHES,
)
from feedcheck.thresholds import DEFAULT_THRESHOLDS, Thresholds


def load_deliveries(
    headers: DataFrame,
    records_path: str,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Load deliveries as their headers arrive, compute metrics and incidents, and quarantine invalid deliveries.

    A header signals that its records are complete in the Parquet data at `records_path`, which is
    re-listed for each micro-batch. A delivery never overwrites one that was received after it. Each
    micro-batch extracts its records once and writes rows only for the batches it contains.
    """
    DELIVERIES.require_columns(headers.columns)

    def process_micro_batch(txn: Transaction, df: DataFrame) -> None:
        load_time = resolve_utc_now(now)
        all_records = store.spark.read.schema(DELIVERED_RECORDS.ddl).parquet(
            records_path
        )
        with short_lived_tables(store.spark) as materialize:
            new_headers = materialize(df)
            records = materialize(
                loading.filter_records_by_delivery(new_headers, all_records)
            )
            intake = loading.take_in(new_headers, records, txn.read(DATA_SOURCES))
            deliveries = _drop_superseded_deliveries(
                admission.get_accepted_deliveries(intake.screened), txn, intake.dates
            )
            load_plan = replace(loading.plan_load(deliveries, load_time), is_patch=True)
            run_concurrently(
                store.spark,
                lambda: loading.store_raw_layer(txn, load_plan, records),
                lambda: loading.store_metrics_and_incidents(
                    txn, load_plan, records, thresholds
                ),
                lambda: loading.quarantine(txn, intake.invalid, records, load_time),
            )

    return write_micro_batches(headers, store, DELIVERIES.name, process_micro_batch)


def raise_incidents(
    metrics: DataFrame,
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> DataStreamWriter:
    """Upsert threshold breaches from a metrics stream into `dq_incidents`. Reprocessing a row is idempotent."""
    is_breach = breaches_any(thresholds=thresholds)

    def process_micro_batch(txn: Transaction, df: DataFrame) -> None:
        source_names = txn.read(DATA_SOURCES).select("source_id", "source_name")
        with short_lived_tables(store.spark) as materialize:
            latest = top_per_group(
                materialize(df), BATCH_KEY, [desc("calculated_at"), desc("metric_id")]
            )
            load_plan = loading.plan_load(
                latest.filter(is_breach).join(source_names, "source_id"),
                resolve_utc_now(now),
            )
        run_concurrently(
            store.spark,
            lambda: loading.quarantine_oversized_values(txn, load_plan),
            lambda: loading.store_incidents(
                txn, replace(load_plan, is_patch=True), thresholds
            ),
        )

    return write_micro_batches(metrics, store, "incidents", process_micro_batch)


def _drop_superseded_deliveries(
    accepted: DataFrame, txn: Transaction, dates: Dates
) -> DataFrame:
    ordering_key = struct("received_at", "delivery_id")
    latest_stored = (
        txn.read(RAW_BATCHES, dates)
        .groupBy(*BATCH_KEY)
        .agg(F.max(ordering_key).alias("stored"))
    )
    joined = accepted.join(latest_stored, list(BATCH_KEY), "left")
    return joined.filter(col("stored").isNull() | (ordering_key > col("stored"))).drop(
        "stored"
    )
