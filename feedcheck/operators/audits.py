"""Post-write audits of constraints that a database would enforce but Parquet does not."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    inline,
    isnotnull,
    lit,
    struct,
)

from feedcheck.functions.cells import all_matching_labels, first_matching_label
from feedcheck.operators.marts import INCIDENT_STATUSES
from feedcheck.tables import (
    BATCH_KEY,
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    RAW_BATCHES,
    RAW_RECORDS,
    SOURCE_UPDATES,
    STORED_TABLES,
    Table,
)
from feedcheck.thresholds import CRITICAL, WARNING

TableReader = Callable[[Table], DataFrame]


@dataclass(frozen=True)
class Check:
    """A check constraint on one column. As in SQL, a row passes if the condition is true or null."""

    column: str
    name: str
    holds: Callable[[Column], Column]

    def is_broken(self) -> Column:
        return ~self.holds(col(self.column))


def _registry_checks(table: Table) -> list[Check]:
    positive_cols = ("expected_daily_records", "freshness_sla_minutes")
    return [
        *(Check(column, "not_null", isnotnull) for column in table.columns),
        *(
            Check(column, "positive", lambda value: value > 0)
            for column in positive_cols
        ),
    ]


def _allowed_values_check(column: str, *allowed: str) -> Check:
    return Check(column, "in_list", lambda value: value.isin(*allowed))


JOB_STATUSES = ("success", "failed")

ROW_CHECKS = {
    DATA_SOURCES: _registry_checks(DATA_SOURCES),
    SOURCE_UPDATES: _registry_checks(SOURCE_UPDATES),
    DELIVERIES: [_allowed_values_check("job_status", *JOB_STATUSES)],
    INGESTION_JOBS: [_allowed_values_check("status", *JOB_STATUSES)],
    RAW_BATCHES: [Check("row_count", "not_negative", lambda value: value >= 0)],
    DQ_INCIDENTS: [
        _allowed_values_check("severity", WARNING, CRITICAL),
        _allowed_values_check("status", *INCIDENT_STATUSES),
    ],
}

KEYED_TABLES = (*STORED_TABLES, SOURCE_UPDATES, DELIVERIES)

# (child, parent) pairs. The foreign key column has the same name as the parent's id column.
FOREIGN_KEYS = (
    (INGESTION_JOBS, DATA_SOURCES),
    (RAW_BATCHES, DATA_SOURCES),
    (RAW_BATCHES, INGESTION_JOBS),
    (RAW_RECORDS, DATA_SOURCES),
    (RAW_RECORDS, RAW_BATCHES),
    (DQ_METRICS, DATA_SOURCES),
    (DQ_INCIDENTS, DATA_SOURCES),
    (DELIVERIES, DATA_SOURCES),
    (DELIVERED_RECORDS, DELIVERIES),
)


def failed_checks(checks: Sequence[Check]) -> Column:
    """Return the checks that a row fails, as an array of 'column: check' strings."""
    return all_matching_labels(
        {f"{check.column}: {check.name}": check.is_broken() for check in checks}
    )


def find_row_violations(
    table: Table, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Return one row per input row and failed check, with the invalid value."""
    check_results = (
        struct(
            lit(check.column).alias("column_name"),
            lit(check.name).alias("check_name"),
            col(check.column).cast("string").alias("found_value"),
            check.is_broken().alias("broken"),
        )
        for check in checks
    )
    invalid_rows = df.filter(
        reduce(
            lambda left, right: left | right, (check.is_broken() for check in checks)
        )
    )
    id_cols = (
        lit(table.name).alias("table_name"),
        col(table.id_column).alias("row_id"),
    )
    return (
        invalid_rows.select(*id_cols, inline(array(*check_results)))
        .filter("broken")
        .drop("broken")
    )


def find_duplicate_keys(
    table: Table, df: DataFrame, key_name: str, key_cols: Sequence[str]
) -> DataFrame:
    """Return one row per duplicated value of `key_cols`. Keys containing a null are ignored."""
    aggs = (
        count("*").alias("copies"),
        F.min(table.id_column).alias("first_row_id"),
        F.max(table.id_column).alias("last_row_id"),
    )
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(*aggs)
        .filter(col("copies") > 1)
        .select(
            lit(table.name).alias("table_name"),
            lit(key_name).alias("key_name"),
            concat_ws("|", *(col(column).cast("string") for column in key_cols)).alias(
                "key_value"
            ),
            "copies",
            "first_row_id",
            "last_row_id",
        )
    )


def find_orphan_keys(
    child: Table, child_df: DataFrame, parent: Table, parent_df: DataFrame
) -> DataFrame:
    """Return one row per foreign key value missing from the parent. Child rows are aggregated before the join."""
    join_key = parent.id_column
    return (
        child_df.groupBy(join_key)
        .agg(count("*").alias("orphan_rows"))
        .dropna(subset=[join_key])
        .join(parent_df.select(join_key), join_key, "left_anti")
        .select(
            lit(child.name).alias("table_name"),
            lit(join_key).alias("column_name"),
            col(join_key).alias("missing_id"),
            lit(parent.name).alias("parent_table"),
            "orphan_rows",
        )
    )


def audit_row_constraints(read_table: TableReader) -> DataFrame:
    """Return all violations of `ROW_CHECKS`."""
    return _union_by_name(
        find_row_violations(table, read_table(table), checks)
        for table, checks in ROW_CHECKS.items()
    )


def audit_unique_keys(read_table: TableReader) -> DataFrame:
    """Return duplicate row ids ('primary') and natural keys ('natural') in `KEYED_TABLES`."""
    duplicate_dfs = []
    for table in KEYED_TABLES:
        df = read_table(table)
        keys = {"primary": (table.id_column,), "natural": table.key}
        duplicate_dfs += [
            find_duplicate_keys(table, df, name, key)
            for name, key in keys.items()
            if key
        ]
    return _union_by_name(duplicate_dfs)


def audit_foreign_keys(read_table: TableReader) -> DataFrame:
    """Return the orphan keys for each relationship in `FOREIGN_KEYS`."""
    dfs = {
        table: read_table(table)
        for table in {table for pair in FOREIGN_KEYS for table in pair}
    }
    return _union_by_name(
        find_orphan_keys(child, dfs[child], parent, dfs[parent])
        for child, parent in FOREIGN_KEYS
    )


def reconcile_store(
    jobs: DataFrame,
    headers: DataFrame,
    records: DataFrame,
    metrics: DataFrame,
    retention_cutoff: date,
) -> DataFrame:
    """Return batches whose job, header, records and metric row are inconsistent, each with its first `problem`.

    Records with a batch date before `retention_cutoff` have expired, so their absence is not reported.
    """
    key_cols = list(BATCH_KEY)
    stored_counts = (
        headers.join(
            records.groupBy("batch_id").agg(count("*").alias("records")),
            "batch_id",
            "left",
        )
        .groupBy(*key_cols)
        .agg(
            count("*").alias("headers"),
            F.sum("records").alias("stored_records"),
            F.max("row_count").alias("row_count"),
        )
    )
    declared_count = col("row_count")
    problem_conditions = {
        "no_job": col("job_records").isNull(),
        "no_header": col("headers") == 0,
        "repeated_header": col("headers") > 1,
        "records_differ": (col("batch_date") >= retention_cutoff)
        & (col("stored_records") != declared_count),
        "no_metrics": col("measured_records").isNull(),
        "counts_differ": (col("job_records") != declared_count)
        | (col("measured_records") != declared_count),
    }
    count_cols = ("job_records", "headers", "stored_records", "measured_records")
    count_dfs = (
        stored_counts,
        jobs.select(*key_cols, col("inserted_records").alias("job_records")),
        metrics.select(*key_cols, col("total_records").alias("measured_records")),
    )
    return (
        _union_by_name(count_dfs)
        .groupBy(*key_cols)
        .agg(*(F.max(name).alias(name) for name in (*count_cols, "row_count")))
        .fillna(0, ["headers", "stored_records"])
        .select(
            *key_cols,
            first_matching_label(problem_conditions).alias("problem"),
            *count_cols,
        )
        .dropna(subset=["problem"])
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
