"""Steps for loading accepted deliveries into a store, shared by backfills and the delivery stream.

Each step rewrites only the affected date partitions, or only the load's own batches if the load is
a patch, and returns the written rows with their `outcome`. Records are never rewritten: new ones
are appended and superseded ones are soft-deleted (retired).
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
)

from feedcheck.functions.cells import all_matching_labels
from feedcheck.operators import merge
from feedcheck.operators.admission import record_error_conditions, validate_deliveries
from feedcheck.operators.constraints import (
    QUALITY_TABLES,
    enforce_constraints,
    oversized_values,
    require_storable,
)
from feedcheck.operators.joins import join_lookup, may_be_hot_key, prefilter
from feedcheck.operators.metrics import with_metrics
from feedcheck.operators.ranking import with_row_number
from feedcheck.operators.rules import find_breaches, format_breaches
from feedcheck.operators.task_sizes import (
    UNKNOWN_SIZE_STATS,
    SizeStats,
    exceeds_task_row_limit,
)
from feedcheck.plans.ids import get_last_id, cache_last_ids, reserve_ids
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import checkpoint
from feedcheck.sources.store import Snapshot, Transaction
from feedcheck.tables import (
    BATCH_KEY,
    CONSTRAINT_VIOLATIONS,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    METRICS,
    OVERSIZED_VALUES,
    QUARANTINED_DELIVERIES,
    QUARANTINED_RECORDS,
    RAW_BATCHES,
    RAW_RECORDS,
    RECORD_TYPES,
    RETIRED_BATCHES,
    Table,
)
from feedcheck.thresholds import GRADED_RULES, RULES, Thresholds

# Maximum number of delivery ids to push down as an IN filter, which lets Parquet skip other deliveries' records.
MAX_LISTED_IDS = 1000


class InputChangedError(RuntimeError):
    """The input records changed between validation and the write. Nothing was committed."""


@dataclass(frozen=True)
class StagedDeliveries:
    """Deliveries with their validation results, from which a load is selected.

    Attributes:
        screened: Checkpointed output of `validate_deliveries`.
        records: All records of these deliveries, possibly along with those of others.
        dates: Batch dates of the deliveries.
        sizes: Size statistics of `records` from validation. `per_key` is None if other deliveries were filtered out.
    """

    screened: DataFrame
    records: DataFrame
    dates: Sequence[date]
    sizes: SizeStats = UNKNOWN_SIZE_STATS

    @property
    def invalid(self) -> DataFrame:
        """Rejected deliveries from active sources."""
        return self.screened.filter(col("is_active") & isnotnull("refusal"))


@dataclass(frozen=True)
class Load:
    """A set of batches to write to a store.

    Attributes:
        batches: One checkpointed row per batch. Its 1-based `serial` is added to a
            reserved id offset, so ids are deterministic across task retries.
        dates: Distinct batch dates.
        size: Number of batches.
        record_count: Sum of `total_records` across the batches.
        now: Load timestamp recorded on the written rows.
        is_patch: Whether to write only these batches' rows, for loads that are small relative to their partitions.
        is_lazy: Whether `batches` is an unevaluated plan over the checkpoint, which each consumer would recompute.
        sizes: Size statistics of the staged deliveries that the batches were selected from.
    """

    batches: DataFrame
    dates: Sequence[date]
    size: int
    record_count: int
    now: datetime
    is_patch: bool = False
    is_lazy: bool = False
    sizes: SizeStats = UNKNOWN_SIZE_STATS


def take_in(
    deliveries: DataFrame, records: DataFrame, sources: DataFrame
) -> StagedDeliveries:
    """Validate and stage deliveries. `records` may also contain records of other deliveries.

    `delivery_id` is the only join key between a record and its header, so records cannot be pruned by
    date. Filtering on the id range instead lets Parquet statistics skip most records from other dates.
    """
    aggregations = (
        F.count("*"),
        F.min("delivery_id"),
        F.max("delivery_id"),
        collect_set("batch_date"),
    )
    count, min_id, max_id, dates = deliveries.agg(*aggregations).first()
    records = records.filter(col("delivery_id").between(min_id, max_id))
    validated, sizes = _screen_with_sizes(deliveries, count, records, sources)
    return StagedDeliveries(validated, records, sorted(dates), sizes)


def filter_records_by_delivery(
    deliveries: DataFrame, records: DataFrame, known: SizeStats = UNKNOWN_SIZE_STATS
) -> DataFrame:
    """Return the records of `deliveries`, which should be a table or checkpoint. Short id lists are pushed down."""
    delivery_ids = deliveries.select("delivery_id").dropna()
    id_literals = [
        str(delivery_id) for (delivery_id,) in delivery_ids.take(MAX_LISTED_IDS + 1)
    ]
    if len(id_literals) > MAX_LISTED_IDS:
        min_id, max_id = delivery_ids.agg(
            F.min("delivery_id"), F.max("delivery_id")
        ).first()
        in_range = records.filter(col("delivery_id").between(min_id, max_id))
        return join_lookup(in_range, delivery_ids, ["delivery_id"], "left_semi", known)
    return records.filter(
        f"delivery_id in ({', '.join(id_literals)})" if id_literals else "false"
    )


def apply_constraints(staged: StagedDeliveries) -> StagedDeliveries:
    """Add metrics to the staged deliveries and set `refusal` on those that violate a store constraint."""
    # This counts ids across all records, so size statistics from a filtered subset do not apply.
    known = UNKNOWN_SIZE_STATS if staged.sizes.per_key is None else staged.sizes
    return replace(
        staged,
        screened=checkpoint(
            enforce_constraints(staged.screened, staged.records, known)
        ),
    )


def plan_load(
    batches: DataFrame,
    now: datetime,
    order: Sequence[str] = ("batch_date", "source_id"),
) -> Load:
    """Checkpoint and number the batches to load. Collects one row per batch date to the driver."""
    numbered = with_row_number(batches, order, "serial")
    daily_counts = (
        numbered.groupBy("batch_date")
        .agg(F.count("*"), F.sum("total_records"))
        .collect()
    )
    return Load(
        batches=numbered,
        dates=sorted(day for day, _, _ in daily_counts),
        size=sum(batch_count for _, batch_count, _ in daily_counts),
        record_count=sum(record_count for _, _, record_count in daily_counts),
        now=now,
    )


def with_new_ids(txn: Transaction, load: Load, column: str) -> Load:
    """Return the load with a newly reserved id for each batch in `column`."""
    id_offset = reserve_ids(txn, column, load.size)
    return replace(
        load, batches=load.batches.withColumn(column, col("serial") + id_offset)
    )


def materialize_load(load: Load) -> Load:
    """Checkpoint a lazy load so that multiple steps can read it without recomputation."""
    return (
        replace(load, batches=checkpoint(load.batches), is_lazy=False)
        if load.is_lazy
        else load
    )


def compute_metrics(load: Load, records: DataFrame, eager: bool = True) -> Load:
    """Add the seven quality metrics to each delivery in the load, unless already present.

    If `eager` is false, counting duplicate ids is deferred until `materialize_load`.
    """
    if set(METRICS) <= set(load.batches.columns):
        return load
    filtered_records = prefilter(records, load.batches, "delivery_id", load.size)
    metrics = with_metrics(load.batches, filtered_records, "delivery_id", load.sizes)
    batches = metrics.select(
        "serial", *BATCH_KEY, "source_name", *METRICS, "total_records"
    )
    lazy_load = replace(load, batches=batches, is_lazy=True)
    return materialize_load(lazy_load) if eager else lazy_load


def compute_metrics_strict(
    load: Load,
    records: DataFrame,
    tables: Sequence[Table] = QUALITY_TABLES,
    eager: bool = True,
) -> Load:
    """Like `compute_metrics`, but fail fast with `ValueOverflowError` if a value overflows a column in `tables`."""
    metrics_load = compute_metrics(load, records, eager)
    # The duplicate rate is below 1 and cannot overflow. Replacing it with a literal avoids scanning the records.
    require_storable(
        metrics_load.batches.withColumn("duplicate_rate", lit(0.0)), tables
    )
    return metrics_load


def quarantine_oversized_values(txn: Transaction, metrics_load: Load) -> None:
    """Write values that overflow metric or incident columns to `oversized_values`, so the job can continue."""
    oversized = oversized_values(metrics_load.batches)
    if not oversized.isEmpty():
        txn.append(
            OVERSIZED_VALUES,
            oversized.withColumn("version", lit(txn.version)),
            metrics_load.dates,
        )


def read_metrics_with_oversized(store: Snapshot) -> DataFrame:
    """Read the stored metrics with numeric values as doubles, restoring quarantined oversized values."""
    metrics = store.read(DQ_METRICS)
    names = [rule.metric for rule in GRADED_RULES]
    value_map = map_from_entries(
        collect_list(struct("metric_name", "true_value"))
    ).alias("oversized")
    oversized = store.read(OVERSIZED_VALUES).groupBy(*BATCH_KEY).agg(value_map)
    restored_values = {
        name: coalesce(col(name).cast("double"), col("oversized")[name])
        for name in names
    }
    return (
        metrics.join(oversized, list(BATCH_KEY), "left")
        .withColumns(restored_values)
        .select(*metrics.columns)
    )


def store_jobs(txn: Transaction, load: Load) -> DataFrame:
    """Upsert one job row per delivery."""
    incoming = with_new_ids(txn, load, "job_id").batches
    return _write(
        txn,
        load,
        INGESTION_JOBS,
        merge.upsert_jobs(_read_merge_target(txn, load, INGESTION_JOBS), incoming),
    )


def store_raw_layer(txn: Transaction, load: Load, records: DataFrame) -> DataFrame:
    """Upsert the jobs and replace each batch's header and records. Returns the headers.

    Records already stored for an identical delivery are not written again.
    """
    cache_last_ids(txn, ["job_id", "batch_id", "record_pk"])
    may_have_headers = txn.may_hold(RAW_BATCHES, load.dates)
    existing = _read_merge_target(txn, load, RAW_BATCHES)
    deliveries = merge.reuse_batch_ids(
        existing, with_new_ids(txn, load, "batch_id").batches
    )
    if may_have_headers:
        # Checkpoint so that the three writes below do not each recompute the join with the existing headers.
        deliveries = checkpoint(deliveries)

    def write_headers() -> DataFrame:
        job_ids = (
            store_jobs(txn, load)
            .groupBy(*BATCH_KEY)
            .agg(F.max("job_id").alias("job_id"))
        )
        headers = merge.replace_headers(
            existing, deliveries.join(job_ids, list(BATCH_KEY)), load.now
        )
        return _write(txn, load, RAW_BATCHES, headers)

    def write_records() -> None:
        new_deliveries = deliveries.filter(~col("is_stored"))
        expected_count = (
            new_deliveries.agg(F.sum("total_records")).first()[0]
            if may_have_headers
            else load.record_count
        )
        if expected_count:
            append_records(
                txn,
                replace(load, batches=new_deliveries, record_count=expected_count),
                records,
            )

    def retire_records() -> None:
        if may_have_headers:
            retired = merge.find_superseded_headers(existing, deliveries).withColumn(
                "retired_at", lit(load.now)
            )
            txn.append(RETIRED_BATCHES, retired, load.dates)

    return run_concurrently(txn.spark, write_headers, write_records, retire_records)[0]


def append_records(txn: Transaction, load: Load, records: DataFrame) -> DataFrame:
    """Append the records of deliveries that already have a `batch_id`, and return the written rows.

    Primary keys are unique but not consecutive, because consecutive numbering would require a shuffle.
    """
    # Each task sorts all of its records by date partition when writing.
    enriched = merge.attach_batch_columns(
        records, load.batches, load.record_count, load.sizes
    )
    last_id = get_last_id(txn, "record_pk")
    new_columns = {
        "record_pk": monotonically_increasing_id() + (last_id + 1),
        "created_at": lit(load.now),
    }
    # There is no shuffle between the observation and the write, so retried tasks are not double-counted.
    observation = Observation()
    aggregations = (F.count("*").alias("count"), F.max("record_pk").alias("last"))
    rows = RAW_RECORDS.project(enriched.withColumns(new_columns)).observe(
        observation, *aggregations
    )
    written = txn.append(RAW_RECORDS, rows, load.dates)
    count = observation.get["count"]
    max_id = observation.get["last"]
    if count != load.record_count:
        raise InputChangedError(
            f"inspected {load.record_count} records but wrote {count}"
        )
    reserve_ids(txn, "record_pk", (max_id or last_id) - last_id)
    return written


def store_metrics(txn: Transaction, metrics_load: Load) -> DataFrame:
    """Upsert one metric row per batch. Oversized values must already have been rejected or quarantined."""
    incoming = _nullify_oversized(
        with_new_ids(txn, metrics_load, "metric_id").batches, DQ_METRICS
    )
    metrics = merge.upsert_metrics(
        _read_merge_target(txn, metrics_load, DQ_METRICS), incoming, metrics_load.now
    )
    return _write(txn, metrics_load, DQ_METRICS, metrics)


def store_incidents(
    txn: Transaction, metrics_load: Load, thresholds: Thresholds
) -> DataFrame:
    """Upsert one incident per rule breach. Oversized values must already have been rejected or quarantined."""
    id_offset = reserve_ids(txn, "incident_id", metrics_load.size * len(RULES))
    incident_id = (col("serial") - 1) * len(RULES) + col("rule_number") + id_offset
    breaches = format_breaches(
        find_breaches(metrics_load.batches, thresholds)
    ).withColumn("incident_id", incident_id)
    existing = _read_merge_target(txn, metrics_load, DQ_INCIDENTS)
    incidents = merge.upsert_incidents(
        existing, _nullify_oversized(breaches, DQ_INCIDENTS), metrics_load.now
    )
    return _write(txn, metrics_load, DQ_INCIDENTS, incidents)


def store_quality_layer(
    txn: Transaction, metrics_load: Load, thresholds: Thresholds
) -> int:
    """Upsert metrics and incidents. Returns the number of breaches, including those already stored."""
    return run_concurrently(
        txn.spark,
        lambda: find_breaches(metrics_load.batches, thresholds).count(),
        lambda: store_metrics(txn, metrics_load),
        lambda: store_incidents(txn, metrics_load, thresholds),
    )[0]


def store_metrics_and_incidents(
    txn: Transaction, load: Load, records: DataFrame, thresholds: Thresholds
) -> None:
    """Compute and upsert a load's metrics and incidents, quarantining oversized values."""
    metrics_load = compute_metrics(load, records)
    run_concurrently(
        txn.spark,
        lambda: quarantine_oversized_values(txn, metrics_load),
        lambda: store_metrics(txn, metrics_load),
        lambda: store_incidents(txn, metrics_load, thresholds),
    )


def quarantine(
    txn: Transaction,
    invalid: DataFrame,
    records: DataFrame,
    now: datetime,
    known: SizeStats = UNKNOWN_SIZE_STATS,
) -> None:
    """Idempotently quarantine the header and all records of invalid deliveries, each with its failure reasons."""
    key = list(QUARANTINED_DELIVERIES.key)
    headers = checkpoint(
        invalid.dropDuplicates(key).join(
            txn.read(QUARANTINED_DELIVERIES), key, "left_anti"
        )
    )
    if not headers.isEmpty():
        rejected = join_lookup(
            filter_records_by_delivery(headers, records, known),
            headers.select(*key),
            ["delivery_id"],
            known=known,
        )
        rejected = rejected.withColumn(
            "reasons", all_matching_labels(record_error_conditions())
        )
        run_concurrently(
            txn.spark,
            lambda: txn.append(
                QUARANTINED_DELIVERIES, headers.withColumn("quarantined_at", lit(now))
            ),
            lambda: txn.append(QUARANTINED_RECORDS, rejected),
        )


def record_violations(txn: Transaction, refused: DataFrame) -> None:
    """Append the constraint violations found by `apply_constraints`, skipping those already stored."""
    violations = CONSTRAINT_VIOLATIONS.project(
        refused.select("delivery_id", *BATCH_KEY, inline("violations"))
    )
    txn.append(
        CONSTRAINT_VIOLATIONS, violations.subtract(txn.read(CONSTRAINT_VIOLATIONS))
    )


def _screen_with_sizes(
    deliveries: DataFrame, delivery_count: int, records: DataFrame, sources: DataFrame
) -> tuple[DataFrame, SizeStats]:
    """Return checkpointed validation results and size statistics, computed in a single pass over the records."""
    flagged = records.withColumn("overfills", exceeds_task_row_limit())
    filtered = prefilter(flagged, deliveries, "delivery_id", delivery_count)
    is_full_scan = filtered is flagged
    headers = deliveries.withColumn("has_header", lit(True))
    exceeds_limit = F.max("overfills").alias("overfills")
    validated = validate_deliveries(
        headers,
        filtered,
        sources,
        exceeds_limit,
        how="full" if is_full_scan else "left",
    )
    # Records without a header are never loaded, but they can still exceed the task row limit or create a hot key.
    relevant = validated.filter(
        col("has_header") | col("overfills") | may_be_hot_key(col("total_records"))
    )
    observation = Observation()
    checkpointed = checkpoint(relevant.observe(observation, exceeds_limit))
    key_counts = checkpointed.select(
        "delivery_id", col("total_records").alias("row_count")
    )
    sizes = SizeStats(
        tasks_fit=not observation.get["overfills"],
        per_key=key_counts if is_full_scan else None,
    )
    return checkpointed.filter("has_header").drop("has_header", "overfills"), sizes


def _read_merge_target(txn: Transaction, load: Load, table: Table) -> DataFrame:
    """Read the existing rows to merge the load into."""
    rows = txn.read(table, load.dates)
    return (
        prefilter(rows, load.batches, "source_id", load.size).select(*table.columns)
        if load.is_patch
        else rows
    )


def _write(txn: Transaction, load: Load, table: Table, merged: DataFrame) -> DataFrame:
    """Write a merge result, persisting `outcome` to avoid recomputing the merge. Table readers ignore that column."""
    target_table = replace(table, types={**table.types, "outcome": "string"})
    if load.is_patch:
        return txn.patch(
            target_table, merged.filter(col("outcome") != "kept"), load.dates
        ).select(*merged.columns)
    return txn.replace(target_table, merged, load.dates).select(*merged.columns)


def _nullify_oversized(rows: DataFrame, table: Table) -> DataFrame:
    decimal_types = {
        name: dtype
        for name, dtype in table.types.items()
        if dtype.startswith("decimal")
    }
    return rows.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in decimal_types.items()}
    )
