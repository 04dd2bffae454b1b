"""Track record ids within a delivery, between consecutive deliveries, and across days.

Aggregations run from fine-grained to coarse keys and joins are salted, so a placeholder id shared by
millions of records never sends them all to one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_or,
    col,
    collect_set,
    count,
    count_if,
    every,
    explode,
    expr,
    isnan,
    when,
)

from feedcheck.operators.components import connected_components, build_star_edges
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.ranking import with_row_number
from feedcheck.sources.scratch import checkpoint
from feedcheck.tables import BATCH_KEY

RECORD_ID = "external_record_id"

# Bit flags indicating which deliveries of a pair contain a record or id.
_PREVIOUS, _CURRENT, _BOTH = 1, 2, 3


def duplicate_id_report(records: DataFrame) -> DataFrame:
    """Report duplicate ids per delivery. `variants` is 1 for exact duplicates and higher for conflicting records.

    Ids are counted first, so record contents are only compared for the few that are duplicated.
    """
    key = ["delivery_id", RECORD_ID]
    records_with_id = records.dropna(subset=[RECORD_ID])
    duplicate_keys = checkpoint(
        records_with_id.groupBy(*key).count().filter(col("count") > 1).drop("count")
    )
    return duplicate_id_report_single_pass(
        join_lookup(records_with_id, duplicate_keys, key, "left_semi")
    )


def duplicate_id_report_single_pass(records: DataFrame) -> DataFrame:
    """Compute `duplicate_id_report` in a single pass, for inputs where duplicates are common."""
    return (
        records.dropna(subset=[RECORD_ID])
        .groupBy("delivery_id", RECORD_ID, *_content_columns())
        .agg(count("*").alias("copies"))
        .groupBy("delivery_id", RECORD_ID)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("variants"),
            F.min("event_ts").alias("first_event_ts"),
            F.max("event_ts").alias("last_event_ts"),
        )
        .filter(col("copies") > 1)
    )


def count_resent_records(records: DataFrame) -> DataFrame:
    """Count distinct ids per source and batch date, and how many of them the source sent for an earlier date."""
    # Each set is bounded by the number of calendar days. Null ids are kept so that their dates still get a row.
    dates_by_id = records.groupBy("source_id", RECORD_ID).agg(
        collect_set("batch_date").alias("dates")
    )
    first_seen = when(col(RECORD_ID).isNotNull(), array_min("dates"))
    resent_first_seen = when(col("origin") < col("batch_date"), col("origin"))
    return (
        dates_by_id.select(
            "source_id",
            first_seen.alias("origin"),
            explode("dates").alias("batch_date"),
        )
        .groupBy(*BATCH_KEY)
        .agg(
            count("origin").alias("distinct_ids"),
            count(resent_first_seen).alias("resent_ids"),
            F.min(resent_first_seen).alias("oldest_origin"),
        )
    )


def redelivery_diff(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged ids in each redelivery relative to the previous delivery."""
    pairs = checkpoint(_pair_consecutive_deliveries(deliveries))
    pair_lookup = pairs.select(
        col("delivery_id").alias("pair"),
        expr(
            f"stack(2, previous_delivery_id, {_PREVIOUS}, delivery_id, {_CURRENT}) as (delivery_id, side)"
        ),
    )
    diff_conditions = {
        "added_ids": col("sides") == _CURRENT,
        "removed_ids": col("sides") == _PREVIOUS,
        "changed_ids": (col("sides") == _BOTH) & ~col("same"),
        "same_ids": col("same"),
    }
    counts = (
        join_lookup(records.dropna(subset=[RECORD_ID]), pair_lookup, ["delivery_id"])
        .groupBy("pair", RECORD_ID, *_content_columns())
        .agg(bit_or("side").alias("sides"))
        .groupBy("pair", RECORD_ID)
        .agg(bit_or("sides").alias("sides"), every(col("sides") == _BOTH).alias("same"))
        .groupBy(col("pair").alias("delivery_id"))
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in diff_conditions.items()
            )
        )
    )
    return pairs.join(counts, "delivery_id", "left").fillna(0, list(diff_conditions))


def id_collision_groups(records: DataFrame) -> DataFrame:
    """Group each source's customers that are linked, directly or transitively, by shared record ids."""
    valid_records = records.filter((col(RECORD_ID) != "") & (col("customer_id") != ""))
    edges = build_star_edges(
        valid_records, "customer_id", ["source_id", RECORD_ID], scope=col("source_id")
    )
    members = connected_components(edges)
    groups = members.groupBy("scope", "label").agg(
        F.min("node").alias("group_customer_id"), count("*").alias("group_size")
    )
    return join_lookup(members, checkpoint(groups), ["scope", "label"]).select(
        col("scope").alias("source_id"),
        col("node").alias("customer_id"),
        "group_customer_id",
        "group_size",
    )


def _content_columns() -> list[Column | str]:
    return [
        "event_ts",
        "customer_id",
        when(~isnan("amount"), col("amount")).alias("amount"),
        "status",
    ]


def _pair_consecutive_deliveries(deliveries: DataFrame) -> DataFrame:
    # Self-join on a global row number instead of using a window per batch: a retry storm may all be in one batch.
    order_by = [*BATCH_KEY, "received_at", "delivery_id"]
    ordered = with_row_number(deliveries.select(*order_by), order_by)
    previous = ordered.select(
        *BATCH_KEY,
        (col("position") + 1).alias("position"),
        col("delivery_id").alias("previous_delivery_id"),
    )
    pairs = ordered.join(previous, [*BATCH_KEY, "position"])
    return pairs.select("delivery_id", "previous_delivery_id", *BATCH_KEY)
