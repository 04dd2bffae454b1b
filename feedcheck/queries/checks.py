"""Validation queries for raw lines, payloads, threshold profiles and store integrity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedcheck.operators import audits, payloads, threshold_profiles, validation
from feedcheck.queries.defaults import RETENTION_CUTOFF
from feedcheck.queries.inputs import read
from feedcheck.sources.folder import open_tables
from feedcheck.tables import (
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_METRICS,
    FEED_LINES,
    INGESTION_JOBS,
    RAW_BATCHES,
    RAW_RECORDS,
    THRESHOLD_PROFILES,
)


def conform_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that satisfy the record contract as typed records."""
    return validation.conform_records(*read(spark, data_dir, FEED_LINES))


def validation_failures(
    spark: SparkSession, data_dir: str, raise_error: bool = False
) -> DataFrame:
    """Return all record contract violations in the raw lines. With `raise_error`, raise one error summarizing them."""
    failures = validation.validation_failures(*read(spark, data_dir, FEED_LINES))
    if raise_error:
        validation.raise_on_failures(failures)
    return failures


def schema_signature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's schema signature, inferred from its payloads, alongside its declared schema drift."""
    return payloads.schema_signature(
        *read(spark, data_dir, DELIVERIES, DELIVERED_RECORDS)
    )


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source's payload keys and value types, including when they were first and last seen."""
    return payloads.payload_key_profile(*read(spark, data_dir, DELIVERED_RECORDS))


def validate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all validation errors in the proposed threshold profiles."""
    return threshold_profiles.validate_thresholds(
        *read(spark, data_dir, THRESHOLD_PROFILES)
    )


def threshold_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each valid threshold profile on the metric history and report the incidents it would have raised."""
    return threshold_profiles.threshold_what_if(
        *read(spark, data_dir, THRESHOLD_PROFILES, DQ_METRICS)
    )


def audit_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a not-null, range or allowed-values constraint."""
    return audits.audit_row_constraints(open_tables(spark, data_dir).read)


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary and natural keys in the store and in the input to be merged into it."""
    return audits.audit_unique_keys(open_tables(spark, data_dir).read)


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys that reference missing sources, jobs, batches or deliveries."""
    return audits.audit_foreign_keys(open_tables(spark, data_dir).read)


def reconcile_store(
    spark: SparkSession, data_dir: str, records_kept_from: date = RETENTION_CUTOFF
) -> DataFrame:
    """Find batches whose job, header, records and metrics are inconsistent."""
    layers = read(spark, data_dir, INGESTION_JOBS, RAW_BATCHES, RAW_RECORDS, DQ_METRICS)
    return audits.reconcile_store(*layers, records_kept_from)
