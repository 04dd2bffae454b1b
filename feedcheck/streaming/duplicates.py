"""Streaming detection of duplicate record ids within a delivery."""

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    isnotnull,
    monotonically_increasing_id,
)
from pyspark.sql.streaming import DataStreamWriter

from feedcheck.operators.joins import join_lookup
from feedcheck.operators.metrics import duplicate_rate
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import short_lived_tables
from feedcheck.sources.store import Snapshot, Store, Transaction
from feedcheck.streaming.sinks import write_micro_batches
from feedcheck.tables import DELIVERED_RECORDS, Table

REPEATED_RECORDS = Table("repeated_records", DELIVERED_RECORDS.types, has_copies=True)
ARRIVED_RECORDS = Table(
    "arrived_records",
    {"delivery_id": "bigint", "total_records": "bigint"},
    has_copies=True,
)

_DEDUP_KEY = ["delivery_id", "external_record_id"]


def flag_duplicate_ids(records: DataFrame, store: Store) -> DataStreamWriter:
    """Write all but the first occurrence of each id to `REPEATED_RECORDS`, and total counts to `ARRIVED_RECORDS`.

    The state is one counter per id. `dropDuplicates` would cause skew by shuffling every occurrence of
    a placeholder id to one task, and would return the first occurrences rather than the duplicates.

    `records` must be a Parquet file stream. The streaming query reads only the ids. Full records are
    then fetched from the micro-batch's files, and only for ids seen more than once.
    """
    id_counts = (
        records.dropna(subset=_DEDUP_KEY)
        .groupBy(*_DEDUP_KEY)
        .agg(count("*").alias("seen"))
    )
    record_files = records.select(
        "delivery_id", col("_metadata.file_path").alias("file")
    )
    updates = record_files.unionByName(
        id_counts.filter(col("seen") > 1), allowMissingColumns=True
    )

    def process_micro_batch(txn: Transaction, df: DataFrame) -> None:
        with short_lived_tables(store.spark) as materialize:
            summary = materialize(
                df.groupBy(*df.columns).agg(count("*").alias("total_records"))
            )
            record_counts = summary.filter(isnotnull("file"))
            duplicate_ids = summary.filter(isnotnull("seen"))
            files = [
                _uri_to_escaped_path(uri)
                for uri in record_counts.agg(collect_set("file")).first()[0]
            ]

            def write_duplicates() -> None:
                new_records = store.spark.read.schema(DELIVERED_RECORDS.ddl).parquet(
                    *files
                )
                occurrences = join_lookup(
                    new_records, duplicate_ids.select(*_DEDUP_KEY, "seen"), _DEDUP_KEY
                )
                tagged = materialize(
                    occurrences.withColumn("row_tag", monotonically_increasing_id())
                )
                txn.append(REPEATED_RECORDS, _drop_first_occurrences(tagged))

            if files:
                run_concurrently(
                    store.spark,
                    write_duplicates,
                    lambda: txn.append(ARRIVED_RECORDS, record_counts),
                )

    return write_micro_batches(
        updates, store, REPEATED_RECORDS.name, process_micro_batch
    )


def compute_duplicate_rates(snapshot: Snapshot) -> DataFrame:
    """Return each delivery's current record count, duplicate count and unrounded duplicate rate."""
    totals = (
        snapshot.read(ARRIVED_RECORDS)
        .groupBy("delivery_id")
        .agg(F.sum("total_records").alias("total_records"))
    )
    duplicate_counts = (
        snapshot.read(REPEATED_RECORDS)
        .groupBy("delivery_id")
        .agg(count("*").alias("repeats"))
    )
    delivery_counts = totals.join(duplicate_counts, "delivery_id", "left").fillna(
        0, ["repeats"]
    )
    return delivery_counts.withColumn("duplicate_rate", duplicate_rate())


def _uri_to_escaped_path(uri: str) -> str:
    """Decode a file URI and escape glob characters so that Spark treats it as a literal path."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def _drop_first_occurrences(occurrences: DataFrame) -> DataFrame:
    # If every occurrence of an id so far is in this micro-batch, one of them is the first occurrence.
    first_occurrences = (
        occurrences.groupBy(*_DEDUP_KEY, "seen")
        .agg(count("*").alias("arrived"), F.min("row_tag").alias("row_tag"))
        .filter(col("arrived") == col("seen"))
    )
    return occurrences.join(first_occurrences.select("row_tag"), "row_tag", "left_anti")
