"""Filters for selecting training data from the metric history.

Each source has one metric row per day, so ten years of history is only a few thousand rows,
regardless of record volume. The models partition by source and scale with the number of sources.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

from feedcheck.operators.trends import freshness_lag_or_null


def is_before_cutoff(cutoff: date) -> Column:
    """Return whether a metric row is in the training period. Rows on or after `cutoff` are held out."""
    return col("batch_date") < cutoff


def is_job_successful() -> Column:
    """Return whether a metric row has no failed jobs, so that its record count is reliable."""
    return col("failed_jobs_count") == 0


def is_baseline_batch() -> Column:
    """Return whether a metric row qualifies for its source's baseline: a successful job with event timestamps."""
    return is_job_successful() & freshness_lag_or_null().isNotNull()
