"""Approximate aggregations that shuffle small, mergeable sketches instead of records."""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count,
    count_if,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from feedcheck.functions.times import minutes_between
from feedcheck.functions.windows import WEEK_DAYS, date_range_window
from feedcheck.operators.joins import join_lookup
from feedcheck.sources.scratch import checkpoint
from feedcheck.tables import BATCH_KEY

# 2^15 HyperLogLog registers give about 0.6% error in at most 32 KB; 2^13 give 1.2% in 8 KB.
ID_SKETCH_BITS = 15
CUSTOMER_SKETCH_BITS = 13

DELAY_QUANTILES = {"p50_minutes": 0.5, "p95_minutes": 0.95, "p99_minutes": 0.99}

# A frequent-items sketch with this many counters has an error of at most 0.35% of the row count.
_TRACKED_CUSTOMERS = 768

# A split-block Bloom filter: each key sets one bit in each of a block's eight 64-bit words.
# At 32 keys per block it takes two bytes per key, with a false positive rate of about 0.1%.
_BLOCK_WORDS = 8
_KEYS_PER_BLOCK = 32


def approx_duplicate_rate(records: DataFrame) -> DataFrame:
    """Estimate each source's rate of duplicate record ids across all deliveries."""
    distinct_estimate = _estimate(
        _distinct_sketch("external_record_id", ID_SKETCH_BITS)
    )
    non_null_count = count("external_record_id")
    return (
        records.groupBy("source_id")
        .agg(
            count("*").alias("total_records"),
            non_null_count.alias("present_ids"),
            least(distinct_estimate, non_null_count).alias("distinct_ids"),
        )
        .withColumn(
            "duplicate_rate",
            (col("present_ids") - col("distinct_ids")) / col("total_records"),
        )
    )


def daily_customer_sketches(records: DataFrame) -> DataFrame:
    """Return one bounded-size row per source and date, with a `records` count and a `customers` HLL sketch."""
    return records.groupBy(*BATCH_KEY).agg(
        count("*").alias("records"),
        _distinct_sketch("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
    )


def customer_coverage(sketches: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Estimate distinct customers per day and over the trailing `days`, using only `daily_customer_sketches`."""
    rolling_sketch = hll_union_agg("customers").over(
        date_range_window(1 - days, 0, "source_id")
    )
    return sketches.withColumn("week", rolling_sketch).select(
        *BATCH_KEY,
        "records",
        _estimate(col("customers")).alias("day_customers"),
        _estimate(col("week")).alias("week_customers"),
    )


def approx_delay_quantiles(
    deliveries: DataFrame, records: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of event-to-receipt delay per source, in minutes."""
    delay = greatest(minutes_between(col("event_ts"), col("received_at")), lit(0.0))
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    events = records.select("delivery_id", "event_ts").filter(
        col("event_ts").isNotNull()
    )
    return (
        join_lookup(
            events,
            deliveries.select("delivery_id", "source_id", "received_at"),
            ["delivery_id"],
        )
        .groupBy("source_id")
        .agg(
            count("*").alias("records"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
            F.max(delay).alias("max_minutes"),
        )
    )


def approx_frequent_customers(
    records: DataFrame, min_share: float = 0.015
) -> DataFrame:
    """Find customer ids in roughly `min_share` or more of a source's records. These are likely placeholders."""
    top_customers = call_function(
        "approx_top_k",
        col("customer_id"),
        lit(_TRACKED_CUSTOMERS),
        lit(_TRACKED_CUSTOMERS),
    )
    return (
        records.filter(col("customer_id").isNotNull())
        .groupBy("source_id")
        .agg(top_customers.alias("top"), count("*").alias("source_records"))
        .select(
            "source_id",
            inline("top").alias("customer_id", "estimated_records"),
            "source_records",
        )
        .filter(col("estimated_records") >= min_share * col("source_records"))
    )


def approx_already_stored(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count records per delivery whose source and id are probably already stored, with no false negatives.

    Builds a Bloom filter over the stored ids as a table of blocks. If that table is small it is
    broadcast, which avoids shuffling the records. Otherwise the records are shuffle-joined to it by block.
    """
    num_blocks = max(math.ceil(stored.count() / _KEYS_PER_BLOCK), 1)
    digest = when(
        isnotnull("external_record_id"), xxhash64("source_id", "external_record_id")
    )
    block_index = when(isnotnull("digest"), pmod(xxhash64("digest"), lit(num_blocks)))
    masks = {
        f"word_{word}": expr(f"shiftleft(1L, int(shiftright(digest, {6 * word}) & 63))")
        for word in range(_BLOCK_WORDS)
    }
    bloom = stored.select(digest.alias("digest")).groupBy(block_index.alias("block"))
    bloom = checkpoint(
        bloom.agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probes = records.select("delivery_id", digest.alias("digest")).withColumn(
        "block", block_index
    )
    all_bits_set = reduce(
        operator.and_, (col(word).bitwiseAND(mask) != 0 for word, mask in masks.items())
    )
    return (
        join_lookup(probes, bloom, ["block"], "left")
        .groupBy("delivery_id")
        .agg(
            count("digest").alias("checked_records"),
            count_if(all_bits_set).alias("suspected_records"),
        )
    )


def _distinct_sketch(column: str, bits: int) -> Column:
    # Hash the values first, because the sketch would ignore empty strings.
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), bits)


def _estimate(sketch: Column) -> Column:
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch
    # with itself makes the estimate depend only on the set of values.
    return hll_sketch_estimate(hll_union(sketch, sketch))
