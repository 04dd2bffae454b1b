"""Default date arguments for the built-in queries. The dates are fixed so that results are reproducible."""

from datetime import UTC, date, datetime, time, timedelta
from typing import Any

from feedcheck.operators.calendar import DateRange
from feedcheck.plans.backfill import DEFAULT_DAYS

RECORD_RETENTION = timedelta(days=7)
HOLDOUT_PERIOD = timedelta(days=28)

TODAY = date(2025, 6, 5)
RETENTION_CUTOFF = TODAY - RECORD_RETENTION
TRAINING_CUTOFF = TODAY - HOLDOUT_PERIOD
RUN_PERIOD = DateRange(date(2025, 6, 1), DEFAULT_DAYS)
RUN_TIMESTAMP = datetime(2025, 7, 5, tzinfo=UTC)


def date_args_as_of(today: date) -> dict[str, Any]:
    """Return all query date arguments relative to `today`, keyed by parameter name."""
    return {
        "today": today,
        "now": datetime.combine(today, time(), UTC),
        "batch_date": today - timedelta(days=1),
        "period": DateRange.before(today, DEFAULT_DAYS),
        "records_kept_from": today - RECORD_RETENTION,
        "cutoff": today - HOLDOUT_PERIOD,
    }
