"""Backfill missing metrics for stored batches whose original deliveries are no longer available."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from feedcheck.functions.cells import first_matching_label
from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators.constraints import require_storable
from feedcheck.operators.joins import prefilter
from feedcheck.operators.metrics import with_metrics, with_record_counts
from feedcheck.operators.ranking import top_per_group
from feedcheck.plans import loading
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import checkpoint
from feedcheck.sources.store import Snapshot, Store
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DQ_METRICS,
    INGESTION_JOBS,
    METRICS,
    RAW_BATCHES,
    RAW_RECORDS,
    REDELIVERY_REQUESTS,
)
from feedcheck.thresholds import DEFAULT_THRESHOLDS, Thresholds


def repair_missing_metrics(
    store: Store,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> DataFrame:
    """Compute metrics from the raw layer and raise incidents for each batch that has no metric row.

    A batch with no job, or whose record count differs from its header, cannot be trusted and is
    listed in `redelivery_requests` instead. Returns the metrics of the repaired batches.
    """
    with store.transaction() as txn:
        headers = checkpoint(_find_headers_without_metrics(txn))
        records = prefilter(txn.read(RAW_RECORDS), headers, "batch_id", headers.count())
        redelivery_conditions = {
            "no_job": col("job_status").isNull(),
            "records_differ": col("row_count") != col("total_records"),
        }
        batches = with_metrics(
            with_record_counts(headers, records, "batch_id"), records, "batch_id"
        )
        batches = checkpoint(
            batches.withColumn("reason", first_matching_label(redelivery_conditions))
        )
        repaired = loading.plan_load(
            batches.filter(col("reason").isNull()), resolve_utc_now(now)
        )
        require_storable(repaired.batches)
        run_concurrently(
            store.spark,
            lambda: loading.store_quality_layer(txn, repaired, thresholds),
            lambda: txn.replace(
                REDELIVERY_REQUESTS, batches.filter(col("reason").isNotNull())
            ),
        )
    return repaired.batches.select(*BATCH_KEY, *METRICS, "total_records")


def _find_headers_without_metrics(store: Snapshot) -> DataFrame:
    unmatched_headers = store.read(RAW_BATCHES).join(
        store.read(DQ_METRICS), list(BATCH_KEY), "left_anti"
    )
    sources = store.read(DATA_SOURCES).select(
        "source_id", "source_name", "expected_daily_records"
    )
    jobs = store.read(INGESTION_JOBS).select(
        "job_id", col("status").alias("job_status")
    )
    latest_headers = top_per_group(unmatched_headers, BATCH_KEY, [desc("batch_id")])
    return latest_headers.join(sources, "source_id").join(jobs, "job_id", "left")
