"""Streaming sinks that write each micro-batch to a store exactly once.

The micro-batch id is committed in the same transaction as its data. When Spark replays the last
micro-batch after a restart, the id shows whether it was already committed. The streaming
checkpoint is kept inside the store, so the two cannot get out of sync.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.sources.store import ConcurrentWriteError, Store, Transaction
from feedcheck.tables import Table

# A row-versioned table is compacted once it has this many parts, which bounds read amplification.
MAX_LIVE_PARTS = 8

MAX_ATTEMPTS = 5

_APPLIED_MICRO_BATCHES_KEY = "applied_increments"


def live_table(name: str, key: dict[str, str], values: dict[str, str]) -> Table:
    """Declare a merge-on-read table: a stream appends changed rows, and reads return the latest row per key."""
    return Table(
        name,
        {**key, **values, "version": "bigint"},
        key=tuple(key),
        versioned_by="version",
    )


def write_micro_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_micro_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls `process_micro_batch` in one transaction per micro-batch.

    The caller sets the trigger and starts the query. For a streaming aggregation, the callback receives
    only the updated groups. On a write conflict, such as an incident being resolved concurrently, the
    micro-batch is retried against the latest version.
    """

    def commit_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id <= store.snapshot().notes.get(
            _APPLIED_MICRO_BATCHES_KEY, {}
        ).get(name, -1):
            # Already committed, but Spark must still process the micro-batch to update its state store.
            df.write.format("noop").mode("append").save()
            return
        for attempt in range(1, MAX_ATTEMPTS + 1):
            try:
                with store.transaction() as txn:
                    process_micro_batch(txn, df)
                    txn.fold(MAX_LIVE_PARTS)
                    txn.notes.setdefault(_APPLIED_MICRO_BATCHES_KEY, {})[
                        name
                    ] = micro_batch_id
                return
            except ConcurrentWriteError:
                if attempt == MAX_ATTEMPTS:
                    raise

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_micro_batch)
    return writer.option("checkpointLocation", f"{store.root}/_streams/{name}")


def upsert_stream(updates: DataFrame, store: Store, table: Table) -> DataStreamWriter:
    """Return a writer that upserts the results of a streaming aggregation into a `live_table`."""

    def process_micro_batch(txn: Transaction, df: DataFrame) -> None:
        txn.append(table, df.withColumn("version", lit(txn.version)))

    return write_micro_batches(updates, store, table.name, process_micro_batch)


def add_missing_keys(store: Store, table: Table, defaults: DataFrame) -> None:
    """Insert default rows for keys missing from a `live_table`, since they may never appear in the stream."""
    with store.transaction() as txn:
        missing_rows = defaults.join(txn.read(table), list(table.key), "left_anti")
        txn.append(table, missing_rows.withColumn("version", lit(txn.version)))
        txn.fold(MAX_LIVE_PARTS)
