"""Serve tables to consumers as SQL views and dashboard extracts."""

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame

from feedcheck.operators import marts, reports
from feedcheck.session import run_concurrently
from feedcheck.sources.folder import Folder
from feedcheck.sources.store import Snapshot
from feedcheck.tables import (
    DATA_SOURCES,
    DQ_INCIDENTS,
    DQ_METRICS,
    SIDE_TABLES,
    STORED_TABLES,
)


def source_status(tables: Snapshot | Folder) -> DataFrame:
    """Build the source status mart from `tables`."""
    return marts.source_status(
        tables.read(DATA_SOURCES), tables.read(DQ_METRICS), tables.read(DQ_INCIDENTS)
    )


def daily_quality(tables: Snapshot | Folder) -> DataFrame:
    """Build the daily quality mart from `tables`."""
    return marts.daily_quality(tables.read(DQ_METRICS), tables.read(DATA_SOURCES))


def incident_summary(tables: Snapshot | Folder) -> DataFrame:
    """Build the incident summary mart from `tables`."""
    return marts.incident_summary(tables.read(DQ_INCIDENTS), tables.read(DATA_SOURCES))


MARTS = {
    "mart_source_status": source_status,
    "mart_daily_quality": daily_quality,
    "mart_incident_summary": incident_summary,
}


def publish_mart(tables: Snapshot | Folder, name: str) -> DataFrame:
    """Register one of `MARTS` as a temporary view and return it."""
    MARTS[name](tables).createOrReplaceTempView(name)
    return tables.spark.table(name)


def publish_views(tables: Snapshot | Folder) -> None:
    """Register temporary views for the six stored tables, the three marts and any side tables in the store."""
    side_tables = [
        table
        for table in SIDE_TABLES
        if isinstance(tables, Snapshot) and tables.may_hold(table)
    ]
    for table in (*STORED_TABLES, *side_tables):
        tables.read(table).createOrReplaceTempView(table.name)
    for name in MARTS:
        publish_mart(tables, name)


def run_sql(
    tables: Snapshot | Folder,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL against the views from `publish_views`. `:name` parameters are bound, never interpolated."""
    publish_views(tables)
    return tables.spark.sql(statement, args=dict(parameters or {}))


def refresh_dashboard(
    tables: Snapshot | Folder, output_dir: str, today: date
) -> DataFrame:
    """Write the four dashboard extracts under `output_dir`, a new folder, and return the dashboard KPIs.

    All extracts come from the same snapshot, and the KPIs are computed from the written status extract.
    """
    sources = tables.read(DATA_SOURCES)
    recent_metrics = reports.recent_metrics(tables.read(DQ_METRICS), today)
    status = source_status(tables)
    extracts = {
        "source_status": status,
        "daily_quality": marts.daily_quality(recent_metrics, sources),
        "latest_snapshot": reports.latest_snapshot(recent_metrics, sources),
        "recent_incidents": reports.recent_incidents(incident_summary(tables)),
    }
    writes = (
        partial(df.write.parquet, f"{output_dir}/{name}")
        for name, df in extracts.items()
    )
    run_concurrently(tables.spark, *writes)
    return reports.status_kpis(
        tables.spark.read.schema(status.schema).parquet(f"{output_dir}/source_status")
    )
