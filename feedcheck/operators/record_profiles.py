"""Profiles of missing fields and late-arriving events that help explain a batch's quality metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
    trim,
)
from pyspark.sql.types import StringType

from feedcheck.functions.cells import is_missing
from feedcheck.functions.times import utc_date
from feedcheck.operators.metrics import RECORD_COLUMNS


def missing_field_profile(records: DataFrame) -> DataFrame:
    """Count missing values and blank strings per delivery and measured column. Blanks do not count as missing."""

    def is_blank(column: str) -> Column:
        return (
            trim(column) == ""
            if isinstance(records.schema[column].dataType, StringType)
            else lit(False)
        )

    field_stats = (
        struct(
            lit(column).alias("column_name"),
            count_if(is_missing(records, column)).alias("missing_values"),
            count_if(is_blank(column)).alias("blank_values"),
        )
        for column in RECORD_COLUMNS.measured
    )
    return (
        records.groupBy("delivery_id")
        .agg(count("*").alias("total_records"), array(*field_stats).alias("fields"))
        .select("delivery_id", "total_records", inline("fields"))
        .select(
            "delivery_id",
            "column_name",
            "total_records",
            "missing_values",
            (col("missing_values") / col("total_records")).alias("missing_rate"),
            "blank_values",
        )
    )


def late_event_profile(records: DataFrame) -> DataFrame:
    """Compute each source's distribution of lateness, in whole days from an event's UTC date to its batch date.

    The window functions run over the aggregated counts, not the raw records.
    """
    window = Window.partitionBy("source_id").orderBy("days_late")
    source_total = F.sum("records").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        records.filter(col("event_ts").isNotNull())
        .groupBy(
            "source_id",
            datediff("batch_date", utc_date(col("event_ts"))).alias("days_late"),
        )
        .agg(count("*").alias("records"))
        .withColumns(
            {
                "share": col("records") / source_total,
                "cumulative_share": F.sum("records").over(window) / source_total,
            }
        )
    )
