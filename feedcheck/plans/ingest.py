"""Ingest raw feed lines by batch, either as typed records or through the full delivery pipeline."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from feedcheck.functions.times import utc_midnight_plus_hours, resolve_utc_now
from feedcheck.operators import admission, validation
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.merge import DAY_CUTOFF_HOUR
from feedcheck.operators.payloads import unexpected_key_sets
from feedcheck.plans import loading
from feedcheck.plans.ids import get_last_id, reserve_ids
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import checkpoint, materialize
from feedcheck.sources.store import Store, Transaction
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DQ_INCIDENTS,
    FEED_RECORDS,
    METRICS,
    QUARANTINED_LINES,
    RAW_RECORDS,
    Table,
)
from feedcheck.thresholds import CRITICAL, DEFAULT_THRESHOLDS, Thresholds

# Schema version and signature used in the headers of batches ingested from files.
FILE_SCHEMA = "feed_file"


def ingest_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Write fully valid batches to `feed_records` and quarantine every line of the other batches.

    Each batch overwrites its previously ingested data, so the same files can safely be re-ingested.
    A rejected batch leaves existing valid records unchanged. Line ids that could collide with an
    earlier ingest are offset, preserving their order.

    Returns one row per batch with its line counts, `accepted` flag and stats on the records this run stored.
    """
    batch_key = list(BATCH_KEY)
    validated = materialize(validation.check_lines(lines))
    batches = _count_lines(validated).withColumn("accepted", col("bad_lines") == 0)
    with store.transaction() as txn:
        validated, dates = _assign_line_ids(txn, validated, batches)
        # Split lines by joining on the rejected batches, a set that stays small much longer than the accepted one.
        rejected_keys = batches.filter("not accepted").select(*batch_key)
        accepted, rejected = (
            join_lookup(validated, rejected_keys, batch_key, how)
            for how in ("left_anti", "left_semi")
        )
        run_concurrently(
            store.spark,
            lambda: _replace_batches(
                txn, FEED_RECORDS, batches.filter("accepted"), accepted, dates
            ),
            lambda: _replace_batches(txn, QUARANTINED_LINES, batches, rejected, dates),
        )

    stored_stats = (
        store.read(FEED_RECORDS, dates)
        .groupBy(*batch_key, lit(True).alias("accepted"))
        .agg(
            count("*").alias("stored_records"),
            F.max("event_ts").alias("newest_event_ts"),
        )
    )
    report = batches.join(stored_stats, [*batch_key, "accepted"], "left").fillna(
        0, ["stored_records"]
    )
    return report.select(
        *batch_key,
        "total_lines",
        "bad_lines",
        "accepted",
        "stored_records",
        "newest_event_ts"
    )


def load_lines(
    store: Store,
    lines: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> DataFrame:
    """Validate and store raw lines, compute metrics and raise incidents, using the same tables as a backfill.

    Files have no header, so each batch is treated as a successful job received at its source's daily
    cutoff, with schema drift if any payload has an unexpected key. A batch with any invalid line is written
    in full to `quarantined_lines`. Reloading the same lines, in any order, creates no duplicates.

    Returns one row per batch with its `outcome` and, if loaded, its stored counts and metrics.
    """
    batch_key = list(BATCH_KEY)
    now = resolve_utc_now(now)
    validated = validation.with_range_failures(validation.check_lines(lines))
    validated = materialize(validated.withColumn("delivery_id", _delivery_id()))
    batches = _count_lines(validated)
    # Null the payload of invalid lines, since a missing payload makes validation reject the delivery.
    records = validated.withColumn(
        "payload", when(validation.is_valid(), col("payload"))
    )
    with store.transaction() as txn:
        sources = txn.read(DATA_SOURCES)
        deliveries = checkpoint(
            admission.validate_deliveries(
                _build_headers(batches, records), records, sources
            )
        )
        load = loading.plan_load(deliveries.filter(isnull("refusal")), now)
        numbered, dates = _assign_line_ids(txn, validated, batches)
        rejected = join_lookup(
            numbered,
            deliveries.filter("refusal = 'invalid'").select(*batch_key),
            batch_key,
            "left_semi",
        )
        run_concurrently(
            store.spark,
            lambda: loading.store_metrics_and_incidents(txn, load, records, thresholds),
            lambda: loading.store_raw_layer(txn, load, records),
            lambda: _replace_batches(
                txn, QUARANTINED_LINES, deliveries.filter("is_active"), rejected, dates
            ),
        )

    critical_count = count_if(col("severity") == CRITICAL).alias("critical_incidents")
    incident_counts = (
        txn.read(DQ_INCIDENTS, dates)
        .groupBy(*batch_key)
        .agg(count("*").alias("incidents"), critical_count)
    )
    record_counts = (
        txn.read(RAW_RECORDS, dates)
        .groupBy(*batch_key)
        .agg(count("*").alias("stored_records"))
    )
    stored_stats = record_counts.join(
        loading.read_metrics_with_oversized(txn), batch_key
    ).join(incident_counts, batch_key, "left")
    return (
        deliveries.select(
            *batch_key,
            coalesce("refusal", lit("loaded")).alias("outcome"),
            "total_lines"
        )
        .join(
            stored_stats.withColumn("outcome", lit("loaded")),
            [*batch_key, "outcome"],
            "left",
        )
        .select(
            *batch_key,
            "outcome",
            "total_lines",
            "stored_records",
            *METRICS,
            "incidents",
            "critical_incidents"
        )
        .fillna(0, ["stored_records", "incidents", "critical_incidents"])
    )


def _count_lines(validated: DataFrame) -> DataFrame:
    counts = count("*").alias("total_lines"), count_if(~validation.is_valid()).alias(
        "bad_lines"
    )
    id_bounds = F.min("line_id").alias("first_line"), F.max("line_id").alias(
        "last_line"
    )
    return checkpoint(validated.groupBy(*BATCH_KEY).agg(*counts, *id_bounds))


def _assign_line_ids(
    txn: Transaction, lines: DataFrame, batches: DataFrame
) -> tuple[DataFrame, list[date]]:
    """Offset line ids past the last allocated id, and return the lines and their batch dates."""
    min_id, max_id, dates = batches.agg(
        F.min("first_line"), F.max("last_line"), collect_set("batch_date")
    ).first()
    if min_id is None:
        return lines, dates
    last_id = get_last_id(txn, "line_id")
    id_offset = max(last_id + 1 - min_id, 0)
    reserve_ids(txn, "line_id", max_id + id_offset - last_id)
    return lines.withColumn("line_id", col("line_id") + id_offset), dates


def _delivery_id() -> Column:
    """Hash the batch key into a deterministic delivery id, negative to avoid collisions with real deliveries."""
    return xxhash64(*BATCH_KEY).bitwiseOR(-(1 << 63))


def _build_headers(batches: DataFrame, records: DataFrame) -> DataFrame:
    drifted = (
        unexpected_key_sets(records)
        .select("delivery_id", lit("unexpected_keys").alias("drift"))
        .distinct()
    )
    defaults = {
        "received_at": utc_midnight_plus_hours(col("batch_date"), DAY_CUTOFF_HOUR),
        "schema_version": lit(FILE_SCHEMA),
        "schema_hash": concat_ws("|", lit(FILE_SCHEMA), "drift"),
        "expected_schema_hash": lit(FILE_SCHEMA),
        "job_status": lit("success"),
        "error_message": lit(None).cast("string"),
    }
    return (
        batches.withColumn("delivery_id", _delivery_id())
        .join(drifted, "delivery_id", "left")
        .withColumns(defaults)
    )


def _replace_batches(
    txn: Transaction,
    table: Table,
    batches: DataFrame,
    rows: DataFrame,
    dates: Sequence[date],
) -> None:
    """Replace the data of `batches` with `rows`, rewriting only date partitions that already contain one of them."""
    batch_key, overlapping_dates = list(BATCH_KEY), []
    if txn.may_hold(table, dates):
        existing_batches = (
            txn.read(table, dates)
            .select(*batch_key)
            .distinct()
            .join(batches, batch_key)
        )
        overlapping_dates = existing_batches.agg(collect_set("batch_date")).first()[0]
    unchanged = txn.read(table, overlapping_dates).join(batches, batch_key, "left_anti")
    txn.clear(table, overlapping_dates)
    txn.append(table, table.project(unchanged).union(table.project(rows)), dates)
