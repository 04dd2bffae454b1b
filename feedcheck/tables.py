"""Schema definitions for the input and store tables.

A *batch* is the data expected from one source for one day, and a *delivery* is one attempt to send it.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BATCH_KEY = ("source_id", "batch_date")
INCIDENT_KEY = (*BATCH_KEY, "metric_name")


class SchemaError(ValueError):
    """The input columns do not match the declared schema."""


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and storage layout.

    Attributes:
        types: Spark SQL type of each column, in order. A row id, if there is one, comes first.
        key: The natural key.
        lineage: Lineage columns populated only by this library's jobs. Optional in external files.
        partitioned: Whether the table is partitioned by `batch_date`.
        retired_by: A tombstone table whose keys identify the logically deleted rows of this table.
        versioned_by: A version column whose highest value marks the current row for each key.
        has_copies: Whether exact duplicate rows are allowed.
    """

    name: str
    types: dict[str, str]
    key: tuple[str, ...] = ()
    lineage: tuple[str, ...] = ()
    partitioned: bool = False
    retired_by: Table | None = None
    versioned_by: str | None = None
    has_copies: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def id_column(self) -> str:
        return self.columns[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def require_columns(self, actual_columns: Iterable[str]) -> None:
        """Raise `SchemaError` listing all missing and extra columns if `actual_columns` do not match the schema."""
        actual_columns = set(actual_columns)
        differences = {
            "missing": set(self.types) - set(self.lineage) - actual_columns,
            "extra": actual_columns - set(self.types),
        }
        errors = [
            f"{kind} columns {sorted(names)}"
            for kind, names in differences.items()
            if names
        ]
        if errors:
            raise SchemaError(f"{self.name} has {' and '.join(errors)}")

    def project(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from `df` in order, cast to their declared types."""
        return df.selectExpr(
            *(
                f"cast({name} as {dtype}) as {name}"
                for name, dtype in self.types.items()
            )
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from joins and unions."""
        null_columns = ", ".join(
            f"cast(null as {dtype}) as {name}" for name, dtype in self.types.items()
        )
        return spark.sql(f"select {null_columns} limit 0")


BATCH_TYPES = {"source_id": "bigint", "batch_date": "date"}

RECORD_TYPES = {
    "external_record_id": "string",
    "event_ts": "timestamp",
    "customer_id": "string",
    "amount": "double",
    "status": "string",
    "payload": "string",
}

RECEIPT_TYPES = {
    "received_at": "timestamp",
    "schema_version": "string",
    "schema_hash": "string",
    "expected_schema_hash": "string",
}

SOURCE_TYPES = {
    "source_name": "string",
    "source_type": "string",
    "domain": "string",
    "owner_team": "string",
    "expected_daily_records": "int",
    "freshness_sla_minutes": "int",
}

METRIC_TYPES = {
    "completeness_rate": "decimal(7,4)",
    "freshness_lag_minutes": "decimal(12,2)",
    "duplicate_rate": "decimal(7,4)",
    "null_rate": "decimal(7,4)",
    "record_count_delta": "decimal(9,4)",
    "schema_drift_flag": "boolean",
    "failed_jobs_count": "int",
}
METRICS = tuple(METRIC_TYPES)

# Input tables

DELIVERIES = Table(
    "deliveries",
    {
        "delivery_id": "bigint",
        **BATCH_TYPES,
        **RECEIPT_TYPES,
        "job_status": "string",
        "error_message": "string",
    },
    key=BATCH_KEY,
)

DELIVERED_RECORDS = Table(
    "delivered_records",
    {"delivery_id": "bigint", **BATCH_TYPES, **RECORD_TYPES},
    has_copies=True,
)

FEED_LINES = Table(
    "feed_lines", {"line_id": "bigint", **BATCH_TYPES, "line_text": "string"}
)

SOURCE_UPDATES = Table(
    "source_updates", {"update_id": "bigint", **SOURCE_TYPES}, key=("source_name",)
)

THRESHOLD_PROFILES = Table(
    "threshold_profiles",
    {
        "profile_name": "string",
        "level_name": "string",
        "threshold_key": "string",
        "limit_value": "double",
    },
    key=("profile_name", "level_name", "threshold_key"),
)

INPUT_TABLES = (
    DELIVERIES,
    DELIVERED_RECORDS,
    FEED_LINES,
    SOURCE_UPDATES,
    THRESHOLD_PROFILES,
)

# Store tables

DATA_SOURCES = Table(
    "data_sources",
    {
        "source_id": "bigint",
        **SOURCE_TYPES,
        "is_active": "boolean",
        "created_at": "timestamp",
    },
    key=("source_name",),
)

INGESTION_JOBS = Table(
    "ingestion_jobs",
    {
        "job_id": "bigint",
        **BATCH_TYPES,
        "started_at": "timestamp",
        "finished_at": "timestamp",
        "status": "string",
        "error_message": "string",
        "inserted_records": "bigint",
    },
    key=BATCH_KEY,
)

RAW_BATCHES = Table(
    "raw_batches",
    {
        "batch_id": "bigint",
        "job_id": "bigint",
        **BATCH_TYPES,
        **RECEIPT_TYPES,
        "row_count": "bigint",
        "created_at": "timestamp",
        "delivery_id": "bigint",
        "records_digest": "bigint",
    },
    key=BATCH_KEY,
    lineage=("delivery_id", "records_digest"),
)

# Tombstones for headers superseded by a redelivery. They logically delete the matching rows
# from raw_records without rewriting files shared with other batches.
RETIRED_BATCHES = Table(
    "retired_batches",
    {"batch_id": "bigint", **BATCH_TYPES, "retired_at": "timestamp"},
    key=("batch_id",),
)

RAW_RECORDS = Table(
    "raw_records",
    {
        "record_pk": "bigint",
        "batch_id": "bigint",
        "source_id": "bigint",
        **RECORD_TYPES,
        "amount": "decimal(12,2)",
        "created_at": "timestamp",
        "batch_date": "date",
    },
    lineage=("batch_date",),
    partitioned=True,
    retired_by=RETIRED_BATCHES,
)

DQ_METRICS = Table(
    "dq_metrics",
    {
        "metric_id": "bigint",
        **BATCH_TYPES,
        **METRIC_TYPES,
        "total_records": "bigint",
        "calculated_at": "timestamp",
    },
    key=BATCH_KEY,
)

DQ_INCIDENTS = Table(
    "dq_incidents",
    {
        "incident_id": "bigint",
        **BATCH_TYPES,
        "metric_name": "string",
        "metric_value": "decimal(12,4)",
        "threshold_value": "decimal(12,4)",
        "severity": "string",
        "status": "string",
        "title": "string",
        "details": "string",
        "opened_at": "timestamp",
        "resolved_at": "timestamp",
    },
    key=INCIDENT_KEY,
)

STORED_TABLES = (
    DATA_SOURCES,
    INGESTION_JOBS,
    RAW_BATCHES,
    RAW_RECORDS,
    DQ_METRICS,
    DQ_INCIDENTS,
)

# Quarantine and error tables

QUARANTINED_DELIVERIES = Table(
    "quarantined_deliveries",
    {
        **DELIVERIES.types,
        "total_records": "bigint",
        "bad_records": "bigint",
        "reasons": "array<struct<reason:string,records:bigint>>",
        "records_digest": "bigint",
        "quarantined_at": "timestamp",
    },
    key=("delivery_id", "records_digest"),
)

QUARANTINED_RECORDS = Table(
    "quarantined_records",
    {**DELIVERED_RECORDS.types, "reasons": "array<string>", "records_digest": "bigint"},
    has_copies=True,
)

# Rejection reasons for deliveries in runs that enforce the store's constraints.
CONSTRAINT_VIOLATIONS = Table(
    "constraint_violations",
    {
        "delivery_id": "bigint",
        **BATCH_TYPES,
        "verdict": "string",
        "table_name": "string",
        "column_name": "string",
        "found_value": "string",
    },
)

# Original metric values that overflow their column's precision and are stored as null in metrics or incidents.
OVERSIZED_VALUES = Table(
    "oversized_values",
    {
        **BATCH_TYPES,
        "metric_name": "string",
        "true_value": "double",
        "version": "bigint",
    },
    key=INCIDENT_KEY,
    versioned_by="version",
)

REJECTED_SOURCE_UPDATES = Table(
    "rejected_source_updates",
    {**SOURCE_UPDATES.types, "reasons": "array<string>"},
    key=("update_id",),
)

REDELIVERY_REQUESTS = Table(
    "redelivery_requests",
    {
        "batch_id": "bigint",
        **BATCH_TYPES,
        "reason": "string",
        "row_count": "bigint",
        "total_records": "bigint",
    },
    key=BATCH_KEY,
)

# Raw feed lines after validation

FEED_RECORDS = Table(
    "feed_records",
    {"line_id": "bigint", **BATCH_TYPES, **RECORD_TYPES},
    partitioned=True,
)

QUARANTINED_LINES = Table(
    "quarantined_lines",
    {
        **FEED_LINES.types,
        "failures": "array<struct<check_name:string,column_name:string,failure_value:string>>",
    },
)

SIDE_TABLES = (
    RETIRED_BATCHES,
    QUARANTINED_DELIVERIES,
    QUARANTINED_RECORDS,
    CONSTRAINT_VIOLATIONS,
    OVERSIZED_VALUES,
    REJECTED_SOURCE_UPDATES,
    REDELIVERY_REQUESTS,
    FEED_RECORDS,
    QUARANTINED_LINES,
)
