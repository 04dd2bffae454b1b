"""Analysis of failed jobs by error template and shared outage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    regexp_replace,
    substring_index,
)

from feedcheck.operators.components import connected_components, build_star_edges
from feedcheck.operators.joins import join_lookup
from feedcheck.sources.scratch import checkpoint

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"


def error_template(message: Column) -> Column:
    """Return the message's first line, replacing each space-separated token containing a digit with '#'."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    return regexp_replace(first_line, _TOKEN_WITH_DIGIT, "#")


def count_failures_by_template(jobs: DataFrame) -> DataFrame:
    """Count failed jobs by the `error_template` of their message."""
    return (
        jobs.filter(col("status") == "failed")
        .groupBy(error_template(col("error_message")).alias("template"))
        .agg(
            count("*").alias("jobs"),
            count_distinct("source_id").alias("sources"),
            F.min("batch_date").alias("first_batch_date"),
            F.max("batch_date").alias("last_batch_date"),
            F.min("job_id").alias("example_job_id"),
        )
    )


def shared_outage_groups(jobs: DataFrame) -> DataFrame:
    """Transitively group sources that failed on the same date with the same message.

    A group probably depends on one upstream system. A source with no shared failures forms its own group.
    """
    failed_jobs = jobs.filter(col("status") == "failed")
    failed_with_message = failed_jobs.filter(col("error_message") != "")
    edges = build_star_edges(
        failed_with_message, "source_id", ["batch_date", "error_message"], scope=lit(0)
    )
    labels = connected_components(edges).select(col("node").alias("source_id"), "label")
    members = checkpoint(
        failed_jobs.groupBy("source_id")
        .agg(count("*").alias("failed_jobs"))
        .join(labels, "source_id", "left")
        .withColumn("label", coalesce("label", "source_id"))
    )
    groups = members.groupBy("label").agg(
        F.min("source_id").alias("group_id"),
        count("*").alias("group_sources"),
        F.sum("failed_jobs").alias("group_failed_jobs"),
    )
    return join_lookup(members, checkpoint(groups), ["label"]).drop(
        "label", "failed_jobs"
    )
