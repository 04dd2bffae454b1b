"""Compute the seven data quality metrics for all batches at once.

Records go through two independent aggregations. Cell counts are plain sums, computed almost entirely
map-side. Counting duplicates requires shuffling the ids, keyed by batch *and* id, so a large batch
is distributed across the cluster and a heavily duplicated id is pre-aggregated before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    greatest,
    lit,
    raise_error,
    struct,
    when,
    zeroifnull,
)

from feedcheck.functions.cells import count_missing_values
from feedcheck.functions.numbers import safe_divide, round_half_even
from feedcheck.functions.times import minutes_between
from feedcheck.operators.task_sizes import (
    UNKNOWN_SIZE_STATS,
    SizeStats,
    split_large_partitions,
)
from feedcheck.tables import BATCH_KEY, METRICS

# Sentinel lag for a batch with no event timestamps. It is not a cap: real lags can be larger.
NO_EVENT_TIME_LAG = 99999
RATE_SCALE = 4
LAG_SCALE = 2

_INVALID_VOLUME_MESSAGE = "source %d: expected_daily_records must be above 0"


class RegistryError(ValueError):
    """Raised when invalid source registry data prevents computing batch metrics."""


@dataclass(frozen=True)
class MetricColumns:
    """The columns used to compute a table's quality metrics.

    Attributes:
        identity: Columns that form the record key. Rows missing any of them are never duplicates.
        critical: Columns included in both the completeness rate and the null rate.
        other: Columns included in the null rate only.
    """

    identity: tuple[str, ...]
    critical: tuple[str, ...]
    other: tuple[str, ...] = ()

    @property
    def measured(self) -> tuple[str, ...]:
        return self.critical + self.other


# Metric columns for feed records. The payload is always excluded.
RECORD_COLUMNS = MetricColumns(
    identity=("external_record_id",),
    critical=("external_record_id", "event_ts", "customer_id"),
    other=("amount", "status"),
)


def cell_counts(df: DataFrame, columns: MetricColumns = RECORD_COLUMNS) -> list[Column]:
    """Return aggregate expressions for `total_records`, `missing_critical` and `missing_measured`."""
    return [
        count("*").alias("total_records"),
        F.sum(count_missing_values(df, columns.critical)).alias("missing_critical"),
        F.sum(count_missing_values(df, columns.measured)).alias("missing_measured"),
    ]


def count_duplicates(
    df: DataFrame,
    group_key: str,
    columns: MetricColumns = RECORD_COLUMNS,
    known: SizeStats = UNKNOWN_SIZE_STATS,
) -> DataFrame:
    """Count duplicate rows (all but the first per id) as `repeats`, for each group that has any.

    Each task keeps its distinct ids in a hash table, so a job first checks for oversized partitions to split.
    """
    return (
        split_large_partitions(df.select(group_key, *columns.identity), known)
        .filter(count_missing_values(df, columns.identity) == 0)
        .groupBy(group_key, *columns.identity)
        .agg((count("*") - 1).alias("repeats"))
        .filter(col("repeats") > 0)
        .groupBy(group_key)
        .agg(F.sum("repeats").alias("repeats"))
    )


def completeness_rate(columns: MetricColumns = RECORD_COLUMNS) -> Column:
    """Return the fraction of critical values that are present, from `cell_counts`, or 0 if there are no rows."""
    total_cells = col("total_records") * len(columns.critical)
    return coalesce(1.0 - safe_divide(col("missing_critical"), total_cells), lit(0.0))


def null_rate(columns: MetricColumns = RECORD_COLUMNS) -> Column:
    """Return the fraction of measured values that are missing, from `cell_counts`, or 1 if there are no rows."""
    total_cells = col("total_records") * len(columns.measured)
    return coalesce(safe_divide(col("missing_measured"), total_cells), lit(1.0))


def duplicate_rate() -> Column:
    """Return `repeats` as a fraction of all rows, including those without an id, or 0 if there are no rows."""
    return coalesce(safe_divide(col("repeats"), col("total_records")), lit(0.0))


def freshness_lag() -> Column:
    """Return minutes from `newest_event_ts` to `received_at`, floored at 0, or `NO_EVENT_TIME_LAG` if unknown."""
    lag = minutes_between(col("newest_event_ts"), col("received_at"))
    return greatest(coalesce(lag, lit(float(NO_EVENT_TIME_LAG))), lit(0.0))


def record_count_delta() -> Column:
    """Return the signed relative deviation of `total_records` from `expected_daily_records`, which must be positive."""
    expected = col("expected_daily_records")
    error_message = format_string(_INVALID_VOLUME_MESSAGE, "source_id")
    delta = (col("total_records") - expected) / expected
    return when(expected > 0, delta).otherwise(raise_error(error_message))


def require_expected_volumes(sources: DataFrame) -> None:
    """Raise `RegistryError` at once for a source on which `record_count_delta` would fail much later."""
    invalid_source = (
        sources.filter(zeroifnull("expected_daily_records") <= 0)
        .select("source_id")
        .first()
    )
    if invalid_source:
        raise RegistryError(_INVALID_VOLUME_MESSAGE % invalid_source.source_id)


def schema_drift() -> Column:
    """Return whether a header's declared schema signature differs from the expected one."""
    return ~col("schema_hash").eqNullSafe(col("expected_schema_hash"))


def failed_jobs() -> Column:
    """Return 1 if `job_status` is exactly 'failed', otherwise 0."""
    return col("job_status").eqNullSafe("failed").cast("int")


def with_record_counts(
    headers: DataFrame,
    records: DataFrame,
    join_key: str,
    *extra_aggs: Column,
    how: str = "left"
) -> DataFrame:
    """Add its records' `cell_counts`, `newest_event_ts` and any `extra_aggs` to each header.

    Headers without records are kept, with `total_records` 0. If `how` is 'full', counts without a header are kept too.
    """
    counts = records.groupBy(join_key).agg(
        *cell_counts(records), F.max("event_ts").alias("newest_event_ts"), *extra_aggs
    )
    return headers.join(counts, join_key, how).fillna(0, ["total_records"])


def with_metrics(
    headers: DataFrame,
    records: DataFrame,
    join_key: str,
    known: SizeStats = UNKNOWN_SIZE_STATS,
) -> DataFrame:
    """Add the seven rounded metrics to headers that already have record counts and an expected volume."""
    rates = {
        "completeness_rate": completeness_rate(),
        "duplicate_rate": duplicate_rate(),
        "null_rate": null_rate(),
        "record_count_delta": record_count_delta(),
    }
    scales = {**dict.fromkeys(rates, RATE_SCALE), "freshness_lag_minutes": LAG_SCALE}
    return (
        headers.join(count_duplicates(records, join_key, known=known), join_key, "left")
        .withColumns({**rates, "freshness_lag_minutes": freshness_lag()})
        .withColumns(
            {name: round_half_even(col(name), scale) for name, scale in scales.items()}
        )
        .withColumns(
            {"schema_drift_flag": schema_drift(), "failed_jobs_count": failed_jobs()}
        )
    )


def quality_metrics(
    deliveries: DataFrame, records: DataFrame, sources: DataFrame
) -> DataFrame:
    """Compute the seven metrics and the record count for every delivery from a registered source."""
    registered = deliveries.join(
        sources.select("source_id", "expected_daily_records"), "source_id"
    )
    metrics = with_metrics(
        with_record_counts(registered, records, "delivery_id"), records, "delivery_id"
    )
    return metrics.select("delivery_id", *BATCH_KEY, *METRICS, "total_records")


def table_quality_metrics(
    df: DataFrame, group_keys: Sequence[str], columns: MetricColumns
) -> DataFrame:
    """Compute unrounded completeness, null and duplicate rates per group for any table, including null group keys."""
    keyed_df = df.withColumn("_group", struct(*group_keys))
    return (
        df.groupBy(*group_keys)
        .agg(*cell_counts(df, columns))
        .withColumn("_group", struct(*group_keys))
        .join(count_duplicates(keyed_df, "_group", columns), "_group", "left")
        .select(
            *group_keys,
            "total_records",
            completeness_rate(columns).alias("completeness_rate"),
            null_rate(columns).alias("null_rate"),
            duplicate_rate().alias("duplicate_rate"),
        )
    )
