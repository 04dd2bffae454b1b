"""Daily volume models that improve on the static expected volume in the source registry."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode_outer,
    floor,
    greatest,
    lit,
    map_from_entries,
    median,
    row_number,
    some,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from feedcheck.functions.kernels import binary_segmentation, sigma_clip
from feedcheck.functions.numbers import safe_divide
from feedcheck.functions.windows import WEEK_DAYS
from feedcheck.models.history import is_before_cutoff, is_job_successful
from feedcheck.tables import BATCH_KEY

# The current level is the median of this many recent batches: enough to be robust to a short outage,
# few enough to track a sustained level shift.
LEVEL_BATCHES = 14


def recalibrate_expected_volume(
    metrics: DataFrame, sources: DataFrame, num_stddevs: int = 3
) -> DataFrame:
    """Propose each source's expected daily volume as the mean after sigma clipping outliers.

    Only a histogram of each source's distinct volumes and their counts is collected for clipping.
    """

    @arrow_udf("array<bigint>")
    def clip_outliers(histograms: pa.Array) -> pa.Array:
        clipped_stats = [
            sigma_clip(histogram, num_stddevs) for histogram in histograms.to_pylist()
        ]
        return pa.array(clipped_stats, pa.list_(pa.int64()))

    inlier_count, record_count, iterations = (
        col("peeled")[index] for index in range(3)
    )
    rounded_mean = call_function(
        "div", 2 * record_count + inlier_count, 2 * inlier_count
    )
    return (
        metrics.filter(is_job_successful())
        .groupBy("source_id", "total_records")
        .agg(count("*").alias("batches"))
        .groupBy("source_id")
        .agg(
            F.sum("batches").alias("batches"),
            collect_list(array("total_records", "batches")).alias("histogram"),
        )
        .withColumn("peeled", clip_outliers("histogram"))
        .join(sources, "source_id")
        .select(
            "source_id",
            "batches",
            inlier_count.alias("kept_batches"),
            iterations.cast("int").alias("rounds"),
            (record_count / inlier_count).alias("typical_records"),
            greatest(rounded_mean, lit(1)).alias("proposed_daily_records"),
            "expected_daily_records",
        )
    )


def volume_change_points(
    metrics: DataFrame, min_segment_size: int = WEEK_DAYS
) -> DataFrame:
    """Segment each source's volume history at level shifts lasting at least `min_segment_size` batches.

    Rows are aggregated by date first, so the collected history is bounded by the number of dates.
    """

    @arrow_udf("array<array<bigint>>")
    def find_segments(histories: pa.Array) -> pa.Array:
        segments = [
            list(binary_segmentation(history, min_segment_size))
            for history in histories.to_pylist()
        ]
        return pa.array(segments, pa.list_(pa.list_(pa.int64())))

    volume = col("total_records").cast("decimal(18,0)")
    start_index, end_index, batch_count, record_count = (
        col("segment")[index] for index in range(4)
    )
    return (
        metrics.filter(is_job_successful())
        .groupBy(*BATCH_KEY)
        .agg(array(count("*"), F.sum(volume), F.sum(volume * volume)).alias("moments"))
        .groupBy("source_id")
        .agg(sort_array(collect_list(struct("batch_date", "moments"))).alias("days"))
        .withColumn("segment", explode_outer(find_segments("days.moments")))
        .select(
            "source_id",
            col("days")[start_index]["batch_date"].alias("start_date"),
            col("days")[end_index]["batch_date"].alias("end_date"),
            batch_count.alias("batches"),
            (record_count / batch_count).alias("mean_records"),
        )
    )


def fit_volume_model(history: DataFrame) -> DataFrame:
    """Fit each source's current `level` and a map of seasonal `factors` by day of the week.

    A weekday's factor is its median ratio to the surrounding week, so level shifts do not affect it.
    Medians make the fit robust to spikes and outages. Failed batches are used only if a source has
    no successful ones. All steps share one shuffle by source.
    """
    source_window = Window.partitionBy("source_id")
    weekday_window = Window.partitionBy("source_id", "weekday")
    week_window = Window.partitionBy("source_id", floor(col("age") / WEEK_DAYS))
    relative_volume = safe_divide(
        col("total_records"), median("total_records").over(week_window)
    )
    # Add one pseudo-observation to shrink factors estimated from few weeks towards 1.
    week_count = count("relative").over(weekday_window)
    factor = (zeroifnull(median("relative").over(weekday_window)) * week_count + 1) / (
        week_count + 1
    )
    recent_deseasonalized = when(
        col("age") < LEVEL_BATCHES, col("total_records") / col("factor")
    )
    return (
        history.withColumn(
            "any_succeeded", some(is_job_successful()).over(source_window)
        )
        .filter(is_job_successful() | ~col("any_succeeded"))
        .select(
            "source_id",
            greatest("total_records", lit(0)).alias("total_records"),
            weekday("batch_date").alias("weekday"),
            (
                row_number().over(
                    source_window.orderBy(desc("batch_date"), "total_records")
                )
                - 1
            ).alias("age"),
        )
        .withColumn("relative", relative_volume)
        .withColumn("factor", factor)
        .groupBy("source_id")
        .agg(
            median(recent_deseasonalized).alias("level"),
            map_from_entries(collect_set(struct("weekday", "factor"))).alias("factors"),
        )
    )


def predict_volumes(model: DataFrame, batches: DataFrame) -> DataFrame:
    """Add `predicted_records` to each batch, dropping sources that `fit_volume_model` has not seen."""
    factor = coalesce(col("factors")[weekday("batch_date")], lit(1.0))
    predictions = batches.join(model, "source_id").withColumn(
        "predicted_records", col("level") * factor
    )
    return predictions.drop("level", "factors")


def volume_forecast(metrics: DataFrame, cutoff: date) -> DataFrame:
    """Fit on the rows before `cutoff` and return predicted and actual volumes for the remaining rows."""
    holdout = metrics.filter(~is_before_cutoff(cutoff)).select(
        *BATCH_KEY, col("total_records").alias("actual_records")
    )
    return predict_volumes(
        fit_volume_model(metrics.filter(is_before_cutoff(cutoff))), holdout
    )
