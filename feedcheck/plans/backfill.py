"""The main job: validate and load a date range, compute its metrics and raise incidents.

A run commits twice: first the raw layer (jobs, headers, records and quarantine), then the quality
layer (metrics and incidents). Rerunning after a failure at any point leaves the store in the same
state as an uninterrupted run, and records that were already published are not rewritten.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    isnull,
    lit,
    struct,
    when,
)

from feedcheck.functions.cells import first_matching_label
from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators import admission
from feedcheck.operators.calendar import DateRange
from feedcheck.operators.constraints import CONSTRAINT_VERDICTS
from feedcheck.operators.metrics import RegistryError, require_expected_volumes
from feedcheck.plans import loading
from feedcheck.plans.maintenance import reset_tables
from feedcheck.session import run_concurrently
from feedcheck.sources.store import Snapshot, Store
from feedcheck.tables import (
    BATCH_KEY,
    CONSTRAINT_VIOLATIONS,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    QUARANTINED_DELIVERIES,
    RAW_BATCHES,
)
from feedcheck.thresholds import DEFAULT_THRESHOLDS, Thresholds

DEFAULT_DAYS = 30
RAW_LAYER = "raw"
QUALITY_LAYER = "quality"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunCounts:
    """Row counts loaded by a run. `incidents` counts all its breaches, including previously stored ones."""

    jobs: int
    records: int
    metrics: int
    incidents: int


@dataclass(frozen=True)
class StrictResult:
    """The result of a strict backfill.

    Attributes:
        outcomes: One row per batch, with its `delivery_id` and an outcome of 'stored', 'refused' or 'not_reached'.
        refused: The rejected delivery that stopped the run, with all its `reasons`, or None if there was none.
    """

    counts: RunCounts
    outcomes: DataFrame
    refused: Row | None


def _log_layer(layer: str) -> None:
    logger.info("published the %s layer", layer)


def run_backfill(
    store: Store,
    deliveries: DataFrame,
    records: DataFrame,
    *,
    start: date | None = None,
    days: int = DEFAULT_DAYS,
    reset: bool = False,
    enforce_constraints: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
    on_published: Callable[[str], None] = _log_layer,
) -> RunCounts:
    """Load the latest valid delivery per batch for active sources, and quarantine invalid deliveries.

    Raises `ValueOverflowError` before anything is published if a metric overflows its target column.

    Args:
        start: The first batch date. By default the range ends yesterday.
        reset: Truncate all tables except the source registry first.
        enforce_constraints: Also quarantine deliveries with an overflowing metric, an unknown job
            status or a missing header value, and record the reasons in `constraint_violations`.
        now: The time used for stored timestamps. Defaults to the current time.
        on_published: Called with the name of each layer once it is visible.
    """
    now = resolve_utc_now(now)
    staged = _validate_and_stage(
        store, deliveries, records, _resolve_period(start, days, now)
    )
    if enforce_constraints:
        staged = loading.apply_constraints(staged)
    load = replace(
        loading.plan_load(admission.get_accepted_deliveries(staged.screened), now),
        sizes=staged.sizes,
    )
    return _publish(
        store, load, staged.invalid, staged.records, reset, thresholds, on_published
    )


def run_nightly(
    store: Store,
    deliveries: DataFrame,
    records: DataFrame,
    batch_date: date | None = None,
    **options: Any,
) -> RunCounts:
    """Load one batch date, by default yesterday, with the options of `run_backfill`. No other date is rewritten."""
    return run_backfill(store, deliveries, records, start=batch_date, days=1, **options)


def run_strict_backfill(
    store: Store,
    deliveries: DataFrame,
    records: DataFrame,
    *,
    start: date | None = None,
    days: int = DEFAULT_DAYS,
    reset: bool = False,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> StrictResult:
    """Like `run_backfill`, but stop at the first batch, by date and source, whose latest delivery is invalid.

    Earlier batches are stored, and the invalid delivery is quarantined with all its failures.
    """
    now = resolve_utc_now(now)
    staged = _validate_and_stage(
        store, deliveries, records, _resolve_period(start, days, now)
    )
    batches = admission.get_latest_deliveries(staged.screened.filter("is_active"))
    invalid = batches.filter("refusal = 'invalid'").select(
        "delivery_id", *BATCH_KEY, "bad_records", "reasons"
    )
    first_invalid = invalid.orderBy("batch_date", "source_id").first()

    outcome = lit("stored")
    if first_invalid:
        logger.warning(
            "stopping at an invalid delivery: %s", first_invalid.asDict(recursive=True)
        )
        sort_key = struct("batch_date", "source_id")
        stop_key = struct(
            lit(first_invalid.batch_date), lit(first_invalid.source_id).cast("bigint")
        )
        outcome = (
            when(sort_key < stop_key, "stored")
            .when(sort_key > stop_key, "not_reached")
            .otherwise("refused")
        )
    batches = batches.withColumn("outcome", outcome)

    load = replace(
        loading.plan_load(batches.filter("outcome = 'stored'"), now), sizes=staged.sizes
    )
    rejected = batches.filter("outcome = 'refused'")
    counts = _publish(
        store, load, rejected, staged.records, reset, thresholds, _log_layer
    )
    return StrictResult(
        counts, batches.select(*BATCH_KEY, "delivery_id", "outcome"), first_invalid
    )


def get_delivery_outcomes(store: Snapshot, deliveries: DataFrame) -> DataFrame:
    """Derive each processed delivery's outcome from the store: 'loaded', 'superseded' or a rejection reason."""
    loaded = store.read(RAW_BATCHES).select("delivery_id", lit("loaded").alias("trace"))
    invalid = (
        store.read(QUARANTINED_DELIVERIES)
        .filter("bad_records > 0")
        .select("delivery_id", lit("invalid"))
    )
    violations = store.read(CONSTRAINT_VIOLATIONS).select("delivery_id", "verdict")
    statuses = (
        loaded.union(invalid)
        .union(violations)
        .dropna()
        .groupBy("delivery_id")
        .agg(collect_set("trace"))
    )
    outcome_conditions = {
        "unknown_source": isnull("is_active"),
        "inactive_source": ~col("is_active"),
        **{
            status: array_contains("traces", status)
            for status in ("loaded", "invalid", *CONSTRAINT_VERDICTS)
        },
        "superseded": lit(True),
    }
    return (
        deliveries.join(store.read(DATA_SOURCES), "source_id", "left")
        .join(statuses.toDF("delivery_id", "traces"), "delivery_id", "left")
        .select(
            "delivery_id",
            *BATCH_KEY,
            first_matching_label(outcome_conditions).alias("verdict"),
        )
    )


def _resolve_period(start: date | None, days: int, now: datetime) -> DateRange:
    return DateRange(start, days) if start else DateRange.before(now.date(), days)


def _validate_and_stage(
    store: Store, deliveries: DataFrame, records: DataFrame, period: DateRange
) -> loading.StagedDeliveries:
    """Validate the input columns and source registry to fail fast before any write, then stage the deliveries."""
    DELIVERIES.require_columns(deliveries.columns)
    DELIVERED_RECORDS.require_columns(records.columns)
    sources = store.read(DATA_SOURCES)
    if sources.filter("is_active").isEmpty():
        raise RegistryError("the registry has no active source")
    require_expected_volumes(sources.filter("is_active"))
    return loading.take_in(period.restrict(deliveries), records, sources)


def _publish(
    store: Store,
    load: loading.Load,
    invalid: DataFrame,
    records: DataFrame,
    reset: bool,
    thresholds: Thresholds,
    on_published: Callable[[str], None],
) -> RunCounts:
    with store.transaction() as txn:
        if reset:
            reset_tables(txn)
        load_with_metrics, *_ = run_concurrently(
            store.spark,
            lambda: loading.compute_metrics_strict(load, records, eager=False),
            lambda: loading.store_raw_layer(txn, load, records),
            lambda: loading.quarantine(txn, invalid, records, load.now, load.sizes),
        )
        if "violations" in invalid.columns:
            loading.record_violations(txn, invalid)
    on_published(RAW_LAYER)
    with store.transaction() as txn:
        # Count duplicate ids in the transaction that stores them, so an earlier failure does not waste that work.
        breach_count = loading.store_quality_layer(
            txn, loading.materialize_load(load_with_metrics), thresholds
        )
    on_published(QUALITY_LAYER)
    return RunCounts(
        jobs=load.size,
        records=load.record_count,
        metrics=load.size,
        incidents=breach_count,
    )
