"""End-to-end batch jobs, each run against a scratch store."""

from contextlib import suppress
from dataclasses import asdict
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, zeroifnull

from feedcheck.operators.calendar import DateRange
from feedcheck.plans import backfill, incidents, maintenance, repair, serving
from feedcheck.queries.defaults import (
    RETENTION_CUTOFF,
    RUN_TIMESTAMP,
    RUN_PERIOD,
    TODAY,
)
from feedcheck.queries.inputs import read, scratch_store
from feedcheck.sources.store import Snapshot, Store
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    RAW_BATCHES,
    RAW_RECORDS,
    STORED_TABLES,
    Table,
)


class _SimulatedFailure(Exception):
    """Raised to interrupt a run when testing failure recovery."""


def backfill_run(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = RUN_PERIOD,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Backfill a period into a copy of the stored tables and return a single row of load counts."""
    store = scratch_store(spark, data_dir, *STORED_TABLES)
    counts = backfill.run_backfill(
        store, *_read_pending_deliveries(spark, data_dir), **asdict(period), now=now
    )
    return spark.range(1).select(
        *(
            lit(count).cast("bigint").alias(name)
            for name, count in asdict(counts).items()
        )
    )


def constrained_backfill(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = RUN_PERIOD,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Backfill with constraints enforced. Return each delivery's verdict and stored batch status and record count."""
    store = scratch_store(spark, data_dir, *STORED_TABLES)
    join_keys = list(BATCH_KEY)
    deliveries_df, records_df = _read_pending_deliveries(spark, data_dir)
    backfill.run_backfill(
        store,
        deliveries_df,
        records_df,
        **asdict(period),
        enforce_constraints=True,
        now=now,
    )
    snapshot = store.snapshot()
    job_status_df = (
        period.restrict(snapshot.read(INGESTION_JOBS))
        .groupBy(*join_keys)
        .agg(max_by("status", "job_id"))
    )
    counts_df = snapshot.read(RAW_RECORDS).groupBy("batch_id").count()
    totals_df = (
        period.restrict(snapshot.read(RAW_BATCHES))
        .join(counts_df, "batch_id")
        .groupBy(*join_keys)
        .sum("count")
    )
    return (
        backfill.get_delivery_outcomes(snapshot, period.restrict(deliveries_df))
        .join(job_status_df.toDF(*join_keys, "stored_status"), join_keys, "left")
        .join(totals_df.toDF(*join_keys, "stored_records"), join_keys, "left")
        .select(
            "delivery_id",
            *join_keys,
            "verdict",
            "stored_status",
            zeroifnull("stored_records").alias("stored_records"),
        )
    )


def strict_backfill(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = RUN_PERIOD,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Backfill until the first invalid batch. Return each batch's outcome, stored record count and `measured` flag."""
    store = scratch_store(spark, data_dir, DATA_SOURCES)
    result = backfill.run_strict_backfill(
        store, *_read_pending_deliveries(spark, data_dir), **asdict(period), now=now
    )
    counts_df = _count_rows_per_batch(
        store.snapshot(), stored_records=RAW_RECORDS, metric_rows=DQ_METRICS
    )
    outcomes_df = result.outcomes.join(counts_df, list(BATCH_KEY), "left").fillna(0)
    return outcomes_df.withColumn("measured", col("metric_rows") > 0).drop(
        "metric_rows"
    )


def reset_and_backfill(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = RUN_PERIOD,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Rebuild a store from its source registry and one period, publish the views, and return source health."""
    store = scratch_store(spark, data_dir, DATA_SOURCES)
    backfill.run_backfill(
        store,
        *_read_pending_deliveries(spark, data_dir),
        **asdict(period),
        reset=True,
        now=now,
    )
    serving.publish_views(store.snapshot())
    return spark.table("mart_source_status")


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    batch_date: date = TODAY,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Incrementally load one day and return each active source's health before and after the load."""
    store = scratch_store(spark, data_dir, *STORED_TABLES)
    snapshot_before = store.snapshot()
    backfill.run_nightly(
        store, *_read_pending_deliveries(spark, data_dir), batch_date, now=now
    )
    snapshot_after = store.snapshot()

    def get_source_health(snapshot: Snapshot, suffix: str) -> DataFrame:
        renames = {"status": f"status_{suffix}", "open_incidents": f"open_{suffix}"}
        return (
            serving.source_status(snapshot)
            .select("source_id", *renames)
            .withColumnsRenamed(renames)
        )

    headers_df = snapshot_after.read(RAW_BATCHES, [batch_date])
    loaded_df = headers_df.filter(
        col("delivery_id").isNotNull() & (col("created_at") == now)
    )
    return (
        get_source_health(snapshot_before, "before")
        .join(get_source_health(snapshot_after, "after"), "source_id")
        .join(
            loaded_df.select("source_id", lit(True).alias("loaded")),
            "source_id",
            "left",
        )
        .fillna(False, ["loaded"])
        .select(
            "source_id",
            "loaded",
            "status_before",
            "status_after",
            "open_before",
            "open_after",
        )
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    period: DateRange = RUN_PERIOD,
    now: datetime = RUN_TIMESTAMP,
) -> DataFrame:
    """Simulate a backfill failure after the raw layer is published, rerun it, and count stored rows per batch."""

    def simulate_failure(layer: str) -> None:
        raise _SimulatedFailure(f"stopped after the {layer} layer")

    root = scratch_store(spark, data_dir, DATA_SOURCES).root
    pending_dfs = _read_pending_deliveries(spark, data_dir)
    with suppress(_SimulatedFailure):
        backfill.run_backfill(
            Store(spark, root),
            *pending_dfs,
            **asdict(period),
            now=now,
            on_published=simulate_failure,
        )
    backfill.run_backfill(Store(spark, root), *pending_dfs, **asdict(period), now=now)
    return _count_rows_per_batch(
        Store(spark, root).snapshot(),
        jobs=INGESTION_JOBS,
        headers=RAW_BATCHES,
        records=RAW_RECORDS,
        metric_rows=DQ_METRICS,
        incidents=DQ_INCIDENTS,
    )


def repair_missing_metrics(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Compute metrics for stored batches that have none, using only the raw layer."""
    return repair.repair_missing_metrics(
        scratch_store(spark, data_dir, *STORED_TABLES), now=now
    )


def resolve_recovered_incidents(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIMESTAMP
) -> DataFrame:
    """Resolve incidents whose metric has had no breach for seven batches and return the updated rows."""
    store = scratch_store(spark, data_dir, DQ_METRICS, DQ_INCIDENTS)
    incidents.resolve_recovered(store, now=now)
    return store.read(DQ_INCIDENTS).filter(
        (col("status") == "resolved") & (col("resolved_at") == now)
    )


def expire_raw_records(
    spark: SparkSession, data_dir: str, records_kept_from: date = RETENTION_CUTOFF
) -> DataFrame:
    """Expire records before the retention cutoff, compact the table, and count remaining records per batch ID."""
    store = scratch_store(spark, data_dir, RAW_BATCHES, RAW_RECORDS)
    maintenance.expire_records(store, records_kept_from)
    maintenance.compact_tables(store, [RAW_RECORDS])
    return (
        store.read(RAW_RECORDS)
        .groupBy("batch_id")
        .agg(F.count("*").alias("stored_records"))
    )


def _read_pending_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read(spark, data_dir, DELIVERIES, DELIVERED_RECORDS)


def _count_rows_per_batch(store: Snapshot, **tables: Table) -> DataFrame:
    tagged_dfs = (
        store.read(table).select(*BATCH_KEY, lit(name).alias("kind"))
        for name, table in tables.items()
    )
    count_exprs = (count_if(col("kind") == name).alias(name) for name in tables)
    return reduce(DataFrame.union, tagged_dfs).groupBy(*BATCH_KEY).agg(*count_exprs)
