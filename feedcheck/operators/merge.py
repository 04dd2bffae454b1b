"""Merge logic for stored tables. Each merge takes stored and incoming rows and returns the updated table.

Incoming rows have a preallocated id, which is discarded if their key already exists.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, isnan, isnotnull, lit, when

from feedcheck.functions.times import utc_midnight_plus_hours
from feedcheck.operators.joins import join_with_bounded_partitions
from feedcheck.operators.ranking import top_per_group, with_row_number
from feedcheck.operators.task_sizes import UNKNOWN_SIZE_STATS, SizeStats
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    RAW_BATCHES,
    RAW_RECORDS,
    RECORD_TYPES,
    Table,
)

# A source's daily cutoff, when its load starts, is 06:00 UTC on the day after the batch date.
DAY_CUTOFF_HOUR = 24 + 6


def upsert(
    table: Table,
    stored: DataFrame,
    incoming: DataFrame,
    keep: Sequence[str] = (),
    when_matched: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert `incoming` into `stored` on the table's key, which must be unique in `incoming`.

    On a match, incoming values (including nulls) overwrite stored ones, except for the row id, the
    columns in `keep`, and those for which `when_matched` has an SQL expression over `old` and `new`.
    The added column `outcome` is 'kept', 'inserted' or, unless `when_matched` overrides it, 'updated'.
    """
    value_columns = [name for name in table.columns if name not in table.key]
    matched = {
        name: f"old.{name}" if name in (table.id_column, *keep) else f"new.{name}"
        for name in value_columns
    }
    matched |= {"outcome": "'updated'", **(when_matched or {})}
    unmatched = {name: (f"old.{name}", f"new.{name}") for name in value_columns} | {
        "outcome": ("'kept'", "'inserted'")
    }
    merge_exprs = (
        f"case when new is null then {old_expr} when old is null then {new_expr} else {matched[name]} end as {name}"
        for name, (old_expr, new_expr) in unmatched.items()
    )

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return table.project(df).selectExpr(
            *table.key, f"struct({', '.join(value_columns)}) as {alias}"
        )

    joined = pack_values(stored, "old").join(
        pack_values(incoming, "new"), list(table.key), "full"
    )
    return joined.selectExpr(*table.key, *merge_exprs)


def upsert_sources(
    sources: DataFrame, updates: DataFrame, last_id: int, now: datetime
) -> DataFrame:
    """Apply the latest update per source name and mark the source active. New sources get ids above `last_id`."""
    latest_updates = top_per_group(updates, ["source_name"], [desc("update_id")])
    matched_updates = latest_updates.join(sources, "source_name", "left_semi")
    new_sources = with_row_number(
        latest_updates.join(sources, "source_name", "left_anti"), ["source_name"]
    )
    incoming = new_sources.unionByName(
        matched_updates, allowMissingColumns=True
    ).withColumns(
        {
            "source_id": col("position") + last_id,
            "is_active": lit(True),
            "created_at": lit(now),
        }
    )
    return upsert(DATA_SOURCES, sources, incoming, keep=["created_at"])


def upsert_jobs(jobs: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Upsert one ingestion job per delivery. `deliveries` must have `total_records` and a preallocated `job_id`."""
    incoming = deliveries.withColumns(
        {
            "started_at": utc_midnight_plus_hours(col("batch_date"), DAY_CUTOFF_HOUR),
            "finished_at": col("received_at"),
            "status": col("job_status"),
            "inserted_records": col("total_records"),
        }
    )
    return upsert(INGESTION_JOBS, jobs, incoming)


def upsert_metrics(
    metrics: DataFrame, batch_metrics: DataFrame, now: datetime
) -> DataFrame:
    """Upsert batch metrics. Each row must have a preallocated `metric_id` and values that fit the column types."""
    return upsert(
        DQ_METRICS, metrics, batch_metrics.withColumn("calculated_at", lit(now))
    )


def upsert_incidents(
    incidents: DataFrame, breaches: DataFrame, now: datetime
) -> DataFrame:
    """Open, refresh or reopen an incident per breach. Breaches must have incident text and a preallocated `incident_id`.

    Existing incidents keep their timestamps and, unless it was 'resolved', their status. No incident is closed.
    """
    incoming = breaches.withColumns({"opened_at": lit(now), "resolved_at": lit(None)})
    lifecycle_exprs = {
        "status": "if(old.status = 'resolved', new.status, old.status)",
        "outcome": "if(old.status = 'resolved', 'reopened', 'refreshed')",
    }
    return upsert(
        DQ_INCIDENTS,
        incidents,
        incoming,
        keep=["opened_at", "resolved_at"],
        when_matched=lifecycle_exprs,
    )


def reuse_batch_ids(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Reuse batch ids for deliveries whose exact records are already stored, as in a rerun or restart.

    For these, the stored `batch_id` replaces the preallocated one and `is_stored` is true.
    """
    join_keys = [*BATCH_KEY, "delivery_id", "records_digest"]
    stored = headers.select(*join_keys, col("batch_id").alias("stored_id"))
    return (
        deliveries.join(stored, join_keys, "left")
        .withColumns(
            {
                "batch_id": coalesce("stored_id", "batch_id"),
                "is_stored": isnotnull("stored_id"),
            }
        )
        .drop("stored_id")
    )


def replace_headers(
    headers: DataFrame, deliveries: DataFrame, now: datetime
) -> DataFrame:
    """Insert one header per delivery, replacing all existing headers with the same batch key.

    `deliveries` must have `batch_id` and `job_id`. `outcome` is 'kept', 'inserted' or 'replaced'.
    """
    key = list(BATCH_KEY)
    incoming = deliveries.withColumns(
        {"row_count": col("total_records"), "created_at": lit(now)}
    )
    existing_keys = (
        headers.select(*key).distinct().withColumn("outcome", lit("replaced"))
    )
    new_headers = (
        RAW_BATCHES.project(incoming)
        .join(existing_keys, key, "left")
        .fillna("inserted", ["outcome"])
    )
    return (
        headers.join(deliveries, key, "left_anti")
        .withColumn("outcome", lit("kept"))
        .unionByName(new_headers)
    )


def find_superseded_headers(headers: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return headers whose records must be deleted. Matching by header lets an empty redelivery clear them too."""
    successors = deliveries.select(*BATCH_KEY, col("batch_id").alias("successor_id"))
    return (
        headers.join(successors, list(BATCH_KEY))
        .filter("batch_id <> successor_id")
        .drop("successor_id")
    )


def attach_batch_columns(
    records: DataFrame,
    batches: DataFrame,
    record_count: int = 0,
    size_stats: SizeStats = UNKNOWN_SIZE_STATS,
) -> DataFrame:
    """Inner join records to their batch headers to add `batch_id`, source and batch date.

    Amounts are rounded to cents (half away from zero), and NaN becomes null. If `record_count` is given,
    the output partitions are small enough to sort.
    """
    batch_lookup = batches.select("delivery_id", "batch_id", *BATCH_KEY)
    joined = join_with_bounded_partitions(
        records.select("delivery_id", *RECORD_TYPES),
        batch_lookup,
        ["delivery_id"],
        record_count,
        size_stats,
    )
    amount = when(~isnan("amount"), col("amount").cast(RAW_RECORDS.types["amount"]))
    return joined.select("batch_id", *BATCH_KEY, *RECORD_TYPES).withColumn(
        "amount", amount
    )
