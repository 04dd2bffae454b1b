"""Store maintenance: initialization, reset, retention and compaction."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from feedcheck.functions.times import resolve_utc_now
from feedcheck.plans.ids import LAST_IDS
from feedcheck.session import file_sized_partitions, run_concurrently
from feedcheck.sources.folder import Folder
from feedcheck.sources.jdbc import Database
from feedcheck.sources.store import Snapshot, Store, Transaction
from feedcheck.tables import (
    CONSTRAINT_VIOLATIONS,
    DATA_SOURCES,
    OVERSIZED_VALUES,
    QUARANTINED_DELIVERIES,
    QUARANTINED_RECORDS,
    RAW_BATCHES,
    RAW_RECORDS,
    REDELIVERY_REQUESTS,
    RETIRED_BATCHES,
    STORED_TABLES,
    Table,
)

_RUN_ARTIFACT_TABLES = (
    RETIRED_BATCHES,
    QUARANTINED_DELIVERIES,
    QUARANTINED_RECORDS,
    CONSTRAINT_VIOLATIONS,
    OVERSIZED_VALUES,
    REDELIVERY_REQUESTS,
)


def shallow_clone_tables(
    store: Store, source: Folder | Snapshot, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Initialize a new store as a shallow clone of exported tables or of another store.

    The clone is copy-on-write: source files are read in place and never modified, so they must not
    be moved or deleted until `compact_tables` has rewritten them into the new store.
    """
    _require_new_store(store)
    if isinstance(source, Folder):
        run_concurrently(
            store.spark, *(partial(source.check, table) for table in tables)
        )
    with store.transaction() as txn:
        for table in tables:
            if isinstance(source, Folder):
                txn.link(table, source.path(table))
            else:
                txn.borrow(table, source)


def import_tables(
    store: Store, database: Database, tables: Sequence[Table] = STORED_TABLES
) -> None:
    """Initialize a new store from identically named tables in a relational database."""
    _require_new_store(store)
    with store.transaction() as txn:
        for table in tables:
            txn.append(table, database.read(store.spark, table))


def reset_tables(txn: Transaction) -> None:
    """Truncate the stored and run artifact tables, reload the source registry and reset the id counters."""
    registry = txn.read(DATA_SOURCES)
    for table in (*STORED_TABLES, *_RUN_ARTIFACT_TABLES):
        txn.clear(table)
    txn.append(DATA_SOURCES, registry)
    txn.notes.pop(LAST_IDS, None)


def expire_records(
    store: Store, cutoff_date: date, now: datetime | None = None
) -> None:
    """Expire records with a batch date before `cutoff_date`, without rewriting any record files.

    Headers, metrics and incidents are retained. Header digests are cleared so that a later backfill of
    those dates reloads the records. A batch with neither a header nor a date is expired based on the
    latest `created_at` of its records.
    """
    with store.transaction() as txn:
        records = txn.read(RAW_RECORDS)
        is_expired = col("batch_date") < cutoff_date
        dates = [
            day
            for (day,) in records.filter(is_expired)
            .select("batch_date")
            .distinct()
            .collect()
        ]
        txn.clear(RAW_RECORDS, dates)
        txn.replace(
            RAW_BATCHES,
            txn.read(RAW_BATCHES, dates).withColumn("records_digest", lit(None)),
            dates,
        )
        # Records from external tables have no batch date, so look it up in their header by `batch_id`.
        undated = (
            records.filter(isnull("batch_date"))
            .groupBy("batch_id")
            .agg(F.max("created_at").alias("stored_at"))
        )
        stored_before_cutoff = col("stored_at") < datetime.combine(
            cutoff_date, time(), UTC
        )
        expired = undated.join(txn.read(RAW_BATCHES), "batch_id", "left").filter(
            coalesce(is_expired, stored_before_cutoff)
        )
        txn.append(
            RETIRED_BATCHES, expired.withColumn("retired_at", lit(resolve_utc_now(now)))
        )


def compact_tables(store: Store, tables: Sequence[Table] = STORED_TABLES) -> None:
    """Compact each table into one folder of well-sized files, dropping replaced and retired rows.

    Old folders remain on disk for earlier versions. `Store.unused_folders` lists them.
    """
    with store.transaction() as txn:
        rewrites = []
        for table in tables:
            partition_columns = ["batch_date"] if "batch_date" in table.types else []
            rewrites.append(
                partial(
                    txn.replace,
                    table,
                    txn.read(table).hint("rebalance", *partition_columns),
                )
            )
        with file_sized_partitions(store.spark):
            run_concurrently(store.spark, *rewrites)
        for table in tables:
            if table.retired_by:
                txn.clear(table.retired_by)


def _require_new_store(store: Store) -> None:
    if store.exists():
        raise FileExistsError(f"{store.root} is a store already")
