"""Builders for small test tables. Tests specify only the relevant columns; the rest get valid defaults."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedcheck.sources.store import Store
from feedcheck.tables import DELIVERED_RECORDS, Table

DAY = date(2025, 6, 1)
RECEIVED_AT = datetime(2025, 6, 2, 7, tzinfo=UTC)
EARLIER = datetime(2025, 1, 1, tzinfo=UTC)
NOW = datetime(2025, 7, 5, tzinfo=UTC)

DEFAULTS = {
    **dict.fromkeys(["source_id", "delivery_id", "job_id", "batch_id"], 1),
    **dict.fromkeys(
        ["expected_daily_records", "inserted_records", "row_count", "total_records"], 2
    ),
    **dict.fromkeys(
        ["created_at", "started_at", "finished_at", "calculated_at", "opened_at"],
        EARLIER,
    ),
    **dict.fromkeys(["schema_version", "schema_hash", "expected_schema_hash"], "v1"),
    **dict.fromkeys(
        ["duplicate_rate", "null_rate", "record_count_delta", "failed_jobs_count"], 0
    ),
    "batch_date": DAY,
    "received_at": RECEIVED_AT,
    "job_status": "success",
    "source_type": "rest",
    "domain": "fleet",
    "owner_team": "north",
    "freshness_sla_minutes": 100,
    "is_active": True,
    "event_ts": RECEIVED_AT - timedelta(hours=1),
    "customer_id": "c",
    "amount": 1.0,
    "payload": "{}",
    "completeness_rate": 1,
    "freshness_lag_minutes": 60,
    "schema_drift_flag": False,
    "metric_name": "null_rate",
    "severity": "warning",
    "title": "old title",
    "details": "old details",
}
DEFAULT_STATUSES = {"ingestion_jobs": "success", "dq_incidents": "open"}


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    decimal_cols = [field.name for field in schema if pa.types.is_decimal(field.type)]
    records = []
    for i, overrides in enumerate(rows, 1):
        assert set(overrides) <= set(
            table.columns
        ), f"{table.name} has no {set(overrides) - set(table.columns)}"
        identifiers = {
            "external_record_id": f"r{i}",
            "source_name": f"feed_{overrides.get('source_id', i)}",
        }
        if table is not DELIVERED_RECORDS:
            identifiers[table.id_column] = i
        row = {
            **DEFAULTS,
            "status": DEFAULT_STATUSES.get(table.name, "settled"),
            **identifiers,
            **overrides,
        }
        records.append(
            {
                **row,
                **{
                    name: Decimal(str(row[name]))
                    for name in decimal_cols
                    if row.get(name) is not None
                },
            }
        )
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_duplicate_records(
    spark: SparkSession, count: int, delivery_id: int = 1
) -> DataFrame:
    """Return `count` copies of a single delivered record."""
    record_df = make_df(spark, DELIVERED_RECORDS, [{"delivery_id": delivery_id}])
    return record_df.selectExpr("*", f"explode(sequence(1, {count})) as copy").drop(
        "copy"
    )


def write_table(output_dir: Path, table: Table, rows: Iterable[Mapping]) -> None:
    pq.write_table(
        make_arrow_table(table, rows).drop_columns(table.lineage),
        output_dir / f"{table.name}.parquet",
    )


def populate_store(
    store: Store, rows_by_table: Mapping[Table, Iterable[Mapping]]
) -> Store:
    with store.transaction() as txn:
        for table, rows in rows_by_table.items():
            txn.replace(table, make_df(store.spark, table, rows).coalesce(1))
    return store
