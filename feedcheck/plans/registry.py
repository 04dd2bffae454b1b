"""Apply updates to the source registry."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from feedcheck.functions.times import resolve_utc_now
from feedcheck.operators import merge
from feedcheck.operators.audits import ROW_CHECKS, failed_checks
from feedcheck.plans.ids import get_max_stored_id
from feedcheck.session import run_concurrently
from feedcheck.sources.scratch import checkpoint
from feedcheck.sources.store import Store
from feedcheck.tables import DATA_SOURCES, REJECTED_SOURCE_UPDATES, SOURCE_UPDATES


def update_registry(
    store: Store, updates: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert and reactivate sources by name, and quarantine invalid updates with their failure reasons.

    Returns the updated registry with each row's `outcome`.
    """
    SOURCE_UPDATES.require_columns(updates.columns)
    validated = updates.withColumn("reasons", failed_checks(ROW_CHECKS[SOURCE_UPDATES]))
    accepted = validated.filter(size("reasons") == 0)
    rejected = validated.filter(size("reasons") > 0)
    with store.transaction() as txn:

        def write_registry() -> DataFrame:
            last_id = get_max_stored_id(txn, "source_id")
            sources = checkpoint(
                merge.upsert_sources(
                    txn.read(DATA_SOURCES), accepted, last_id, resolve_utc_now(now)
                )
            )
            txn.replace(DATA_SOURCES, sources)
            return sources

        def write_rejected() -> None:
            newly_rejected = rejected.join(
                txn.read(REJECTED_SOURCE_UPDATES), "update_id", "left_anti"
            )
            txn.append(REJECTED_SOURCE_UPDATES, newly_rejected)

        registry, _ = run_concurrently(store.spark, write_registry, write_rejected)
    return registry
