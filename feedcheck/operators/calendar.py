"""Expected batch dates for each source and detection of missing batches."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    zip_with,
)

from feedcheck.operators.admission import filter_valid_deliveries
from feedcheck.tables import BATCH_KEY, SOURCE_TYPES


@dataclass(frozen=True)
class DateRange:
    """A range of `days` consecutive batch dates beginning at `start`."""

    start: date
    days: int

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"days must be at least 1, not {self.days}")

    @classmethod
    def before(cls, today: date, days: int) -> "DateRange":
        """Return the range of `days` dates ending the day before `today`."""
        return cls(today - timedelta(days=days), days)

    @property
    def end(self) -> date:
        """The last date of the range."""
        return self.start + timedelta(days=self.days - 1)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose `batch_date` is in the range."""
        return df.filter(col("batch_date").between(self.start, self.end))

    def gaps(self, covered_dates: Column) -> Column:
        """Return the maximal runs of dates missing from `covered_dates`, an array of distinct dates in the range."""
        day_before = lit(self.start - timedelta(days=1))
        day_after = lit(self.end + timedelta(days=1))
        dates = sort_array(covered_dates)

        def build_gap(prev_date: Column, next_date: Column) -> Column:
            return struct(
                date_add(prev_date, 1).alias("gap_start"),
                date_sub(next_date, 1).alias("gap_end"),
                (datediff(next_date, prev_date) - 1)
                .cast("bigint")
                .alias("missing_days"),
                (next_date == day_after).alias("ongoing"),
            )

        candidate_gaps = zip_with(
            array_prepend(dates, day_before), array_append(dates, day_after), build_gap
        )
        return F.filter(candidate_gaps, lambda gap: gap["missing_days"] > 0)


def active_sources(sources: DataFrame) -> DataFrame:
    """Return the active sources, which are the ones a run processes."""
    return sources.filter("is_active").select("source_id", *SOURCE_TYPES)


def backfill_grid(
    sources: DataFrame, deliveries: DataFrame, period: DateRange
) -> DataFrame:
    """Return every batch expected from active sources in `period`, with its delivery `attempts` (0 if none)."""
    dates = sequence(lit(period.start), lit(period.end))
    expected_batches = active_sources(sources).select(
        "source_id", explode(dates).alias("batch_date")
    )
    attempts = (
        period.restrict(deliveries)
        .groupBy(*BATCH_KEY)
        .agg(
            count("*").alias("attempts"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return expected_batches.join(attempts, list(BATCH_KEY), "left").fillna(
        0, ["attempts"]
    )


def find_missing_batches(
    sources: DataFrame, deliveries: DataFrame, records: DataFrame, period: DateRange
) -> DataFrame:
    """Return the batches expected in `period` that have no valid delivery, with their `cause` and owner team.

    These batches get no metric row and so raise no incident. They appear only in this report.
    """
    cause = when(col("attempts") == 0, "never_delivered").otherwise(
        "all_deliveries_invalid"
    )
    return (
        backfill_grid(sources, deliveries, period)
        .join(
            filter_valid_deliveries(period.restrict(deliveries), records),
            list(BATCH_KEY),
            "left_anti",
        )
        .join(sources, "source_id")
        .select(
            *BATCH_KEY,
            "source_name",
            "owner_team",
            cause.alias("cause"),
            "attempts",
            "expected_daily_records",
        )
    )
