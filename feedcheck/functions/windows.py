"""Window specs for daily data. Partitions have one row per date, so their size is bounded by the date range."""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import unix_date

WEEK_DAYS = 7


def date_range_window(
    start_offset: int, end_offset: int, *partition_cols: str
) -> WindowSpec:
    """Return a window from `start_offset` to `end_offset` calendar days relative to the current row's `batch_date`."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(unix_date("batch_date"))
        .rangeBetween(start_offset, end_offset)
    )
