"""Validation and deduplication of deliveries before loading."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnan,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from feedcheck.functions.cells import row_hash, first_matching_label
from feedcheck.operators.metrics import with_record_counts
from feedcheck.operators.ranking import top_per_group
from feedcheck.sources.scratch import checkpoint
from feedcheck.tables import BATCH_KEY, RECORD_TYPES

# The smallest amount that overflows decimal(12,2) when rounded to cents.
AMOUNT_OVERFLOW = 9_999_999_999.995


def record_error_conditions() -> dict[str, Column]:
    """Map each reason a typed record cannot be stored to the condition that detects it."""
    amount = col("amount")
    return {
        "null_payload": col("payload").isNull(),
        "amount_out_of_range": (F.abs(amount) >= AMOUNT_OVERFLOW) & ~isnan(amount),
    }


def filter_valid_deliveries(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Return deliveries with no invalid records, regardless of source status or superseding deliveries."""
    invalid_ids = (
        records.filter(first_matching_label(record_error_conditions()).isNotNull())
        .select("delivery_id")
        .distinct()
    )
    return deliveries.join(invalid_ids, "delivery_id", "left_anti")


def profile_deliveries(
    deliveries: DataFrame, records: DataFrame, *extra_aggs: Column, how: str = "left"
) -> DataFrame:
    """Add record statistics to each delivery header, computed in a single pass.

    Adds the record counts, `bad_records`, their `reasons` with a count for each, and
    `records_digest`, an order-independent checksum. `extra_aggs` and `how` are passed to
    `with_record_counts`.
    """
    error_conditions = record_error_conditions()
    reasons = array(
        *(
            struct(lit(reason).alias("reason"), count_if(condition).alias("records"))
            for reason, condition in error_conditions.items()
        )
    )
    # XOR alone would cancel out pairs of duplicates, and summing the full hashes would overflow.
    digest = xxhash64(
        bit_xor("fingerprint"), F.sum(shiftright("fingerprint", 48)), count("*")
    )
    return with_record_counts(
        deliveries,
        records.withColumn("fingerprint", row_hash(list(RECORD_TYPES))),
        "delivery_id",
        count(first_matching_label(error_conditions)).alias("bad_records"),
        F.filter(reasons, lambda entry: entry["records"] > 0).alias("reasons"),
        digest.alias("records_digest"),
        *extra_aggs,
        how=how,
    ).fillna(0, ["bad_records", "records_digest"])


def validate_deliveries(
    deliveries: DataFrame,
    records: DataFrame,
    sources: DataFrame,
    *extra_aggs: Column,
    how: str = "left",
) -> DataFrame:
    """Profile and validate each delivery independently. `refusal` is the rejection reason, or null if valid."""
    registry = sources.select(
        "source_id", "source_name", "expected_daily_records", "is_active"
    )
    rejection_conditions = {
        "unknown_source": col("is_active").isNull(),
        "inactive_source": ~col("is_active"),
        "invalid": col("bad_records") > 0,
    }
    profiled = profile_deliveries(deliveries, records, *extra_aggs, how=how).join(
        registry, "source_id", "left"
    )
    return profiled.withColumn("refusal", first_matching_label(rejection_conditions))


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each batch by `received_at`, breaking ties by highest id."""
    return top_per_group(
        deliveries, BATCH_KEY, [desc("received_at"), desc("delivery_id")]
    )


def get_accepted_deliveries(validated: DataFrame) -> DataFrame:
    """Return the latest delivery for each batch among those that passed `validate_deliveries`."""
    return get_latest_deliveries(validated.filter(col("refusal").isNull()))


def classify_deliveries(
    deliveries: DataFrame, records: DataFrame, sources: DataFrame
) -> DataFrame:
    """Assign each delivery a `verdict`: its rejection reason if any, otherwise 'superseded' or 'accepted'."""
    columns = ["delivery_id", *BATCH_KEY, "total_records", "bad_records"]
    validated = validate_deliveries(deliveries, records, sources)
    validated = checkpoint(validated.select(*columns, "received_at", "refusal"))
    accepted = get_accepted_deliveries(validated).select(
        "delivery_id", lit("accepted").alias("acceptance")
    )
    verdict = coalesce("refusal", "acceptance", lit("superseded"))
    return validated.join(accepted, "delivery_id", "left").select(
        *columns, verdict.alias("verdict")
    )
