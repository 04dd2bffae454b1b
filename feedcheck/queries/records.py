"""Exact and approximate profiling queries over delivered records."""

from pyspark.sql import DataFrame, SparkSession

from feedcheck.operators import record_ids, record_profiles, sampling, shifts, sketches
from feedcheck.queries.inputs import read
from feedcheck.sources.scratch import materialize
from feedcheck.tables import DELIVERED_RECORDS, DELIVERIES, RAW_RECORDS


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and blank values separately for each delivery and field."""
    return record_profiles.missing_field_profile(
        *read(spark, data_dir, DELIVERED_RECORDS)
    )


def late_event_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's events by their age in days when the batch is due."""
    return record_profiles.late_event_profile(*read(spark, data_dir, DELIVERED_RECORDS))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate record IDs in each delivery."""
    return record_ids.duplicate_id_report(*read(spark, data_dir, DELIVERED_RECORDS))


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the record IDs in each batch that its source already sent on an earlier day."""
    return record_ids.count_resent_records(*read(spark, data_dir, DELIVERED_RECORDS))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the additions, removals and changes in each redelivery."""
    return record_ids.redelivery_diff(
        *read(spark, data_dir, DELIVERIES, DELIVERED_RECORDS)
    )


def id_collision_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of customers connected by record ID collisions within a source."""
    return record_ids.id_collision_groups(*read(spark, data_dir, DELIVERED_RECORDS))


def status_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each batch's status distribution relative to its source's previous week."""
    return shifts.status_mix_shift(*read(spark, data_dir, DELIVERED_RECORDS))


def amount_distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the shift in each batch's amount distribution from the previous batch, e.g. after a unit change."""
    return shifts.amount_distribution_shift(*read(spark, data_dir, DELIVERED_RECORDS))


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw an unbiased, reproducible sample of 20 incomplete records per source."""
    return sampling.review_sample(*read(spark, data_dir, DELIVERED_RECORDS), seed=seed)


def approx_duplicate_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's duplicate ID rate across all its deliveries."""
    return sketches.approx_duplicate_rate(*read(spark, data_dir, DELIVERED_RECORDS))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct customers per day and trailing week from materialized daily sketches."""
    daily_sketches = materialize(
        sketches.daily_customer_sketches(*read(spark, data_dir, DELIVERED_RECORDS))
    )
    return sketches.customer_coverage(daily_sketches)


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail event-to-receipt latency for each source."""
    return sketches.approx_delay_quantiles(
        *read(spark, data_dir, DELIVERIES, DELIVERED_RECORDS)
    )


def approx_frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer IDs so frequent in a source that they are likely placeholder values."""
    return sketches.approx_frequent_customers(*read(spark, data_dir, DELIVERED_RECORDS))


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many of each delivery's records are already stored."""
    return sketches.approx_already_stored(
        *read(spark, data_dir, DELIVERED_RECORDS, RAW_RECORDS)
    )
