"""Learn per-source alert thresholds from metric history instead of using one global setting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, first, lit, row_number, when

from feedcheck.functions.numbers import P95, P99, quantile_rank
from feedcheck.models.history import is_before_cutoff, is_baseline_batch
from feedcheck.operators.rules import badness, severity_for_level, explode_rules
from feedcheck.thresholds import CRITICAL, GRADED_RULES, WARNING


def learn_thresholds(metrics: DataFrame, cutoff: date) -> DataFrame:
    """Compute thresholds per source and metric at the worst 5% and 1% of baseline batches before `cutoff`.

    Also backtest them by counting the alerts they would have raised on or after `cutoff`.
    """
    is_training = ~col("later")
    series_window = Window.partitionBy("source_id", "metric_name").orderBy(
        "later", "badness"
    )
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(when(col("place") == rank, col("badness"))).over(unbounded_window)

    severity = severity_for_level(col("badness"), col(WARNING), col(CRITICAL))
    return (
        metrics.filter(is_baseline_batch() | ~is_before_cutoff(cutoff))
        .select(
            "source_id",
            (~is_before_cutoff(cutoff)).alias("later"),
            explode_rules(
                GRADED_RULES, badness=badness, sign=lambda rule: lit(rule.sign)
            ),
        )
        .withColumns(
            {
                "place": row_number().over(series_window),
                "size": count_if(is_training).over(unbounded_window),
            }
        )
        .filter(col("size") > 0)
        .withColumns(
            {
                WARNING: get_value_at_rank(quantile_rank(col("size"), P95)),
                CRITICAL: get_value_at_rank(quantile_rank(col("size"), P99)),
            }
        )
        .groupBy("source_id", "metric_name")
        .agg(
            count_if(is_training).alias("training_batches"),
            first(col(WARNING) * col("sign")).alias("warning_limit"),
            first(col(CRITICAL) * col("sign")).alias("critical_limit"),
            count_if("later").alias("later_batches"),
            count_if(col("later") & (severity == WARNING)).alias("later_warnings"),
            count_if(col("later") & (severity == CRITICAL)).alias("later_criticals"),
        )
    )
