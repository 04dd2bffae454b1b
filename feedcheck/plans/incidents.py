"""Update incident statuses. Pipeline runs only open incidents; users acknowledge and resolve them."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators.incident_history import recovered_incidents
from feedcheck.operators.marts import INCIDENT_STATUSES
from feedcheck.sources.scratch import checkpoint
from feedcheck.sources.store import Store, Transaction
from feedcheck.tables import DQ_INCIDENTS, DQ_METRICS
from feedcheck.thresholds import DEFAULT_THRESHOLDS, Thresholds

CLEAN_BATCHES = 7


def set_incident_status(
    store: Store, incidents: DataFrame, status: str, now: datetime | None = None
) -> int:
    """Set the status of the stored incidents that match `incidents` on `incident_id`.

    Resolving also sets `resolved_at`. Returns the number of incidents whose status changed.
    """
    if status not in INCIDENT_STATUSES:
        raise ValueError(f"status must be one of {INCIDENT_STATUSES}, not {status!r}")
    with store.transaction() as txn:
        return _set_status(txn, incidents, status, now)


def resolve_recovered(
    store: Store,
    clean_batches: int = CLEAN_BATCHES,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    now: datetime | None = None,
) -> int:
    """Resolve incidents whose metric has passed its rule in the source's last `clean_batches` batches.

    This stops a stale incident from marking a source unhealthy indefinitely. Returns the number resolved.
    """
    with store.transaction() as txn:
        recovered = recovered_incidents(
            txn.read(DQ_INCIDENTS), txn.read(DQ_METRICS), thresholds
        )
        return _set_status(
            txn,
            recovered.filter(col("clean_batches") >= clean_batches),
            "resolved",
            now,
        )


def _set_status(
    txn: Transaction, incidents: DataFrame, status: str, now: datetime | None
) -> int:
    new_values = {"status": lit(status)}
    if status == "resolved":
        new_values["resolved_at"] = lit(resolve_utc_now(now))
    candidates = txn.read(DQ_INCIDENTS).filter(col("status") != status)
    updated = checkpoint(
        candidates.join(incidents, "incident_id", "left_semi").withColumns(new_values)
    )
    counts_by_date = dict(updated.groupBy("batch_date").count().collect())
    unchanged = txn.read(DQ_INCIDENTS, counts_by_date).join(
        updated, "incident_id", "left_anti"
    )
    txn.replace(DQ_INCIDENTS, unchanged.unionByName(updated), counts_by_date)
    return sum(counts_by_date.values())
