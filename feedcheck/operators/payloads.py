"""Detect schema drift from payload contents, regardless of the schema the producer declares."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from feedcheck.functions import json_text
from feedcheck.operators.metrics import schema_drift
from feedcheck.tables import BATCH_KEY

# The expected payload keys, each with an example value of its usual type. Nearly all payloads
# match this schema and are recognised without being parsed.
EXPECTED_PAYLOAD = {"source_type": "", "domain": "", "row_number": 0}


def unexpected_key_sets(
    records: DataFrame, expected: Mapping[str, Any] = EXPECTED_PAYLOAD
) -> DataFrame:
    """Return the unexpected `keys` and the `records` count for each delivery and payload shape that has such keys."""
    candidates = records.filter(
        ~json_text.matches_example_schema(col("payload"), expected)
    )
    shape = json_text.json_skeleton(col("payload"))
    shapes = _parse_payload_shapes(
        candidates, "delivery_id", shape, count("*").alias("records")
    )
    expected_keys = lit([json_text.marked(key) for key in expected]).cast(
        "array<string>"
    )
    unexpected_keys = transform(
        array_except("keys", expected_keys), json_text.string_text
    )
    return shapes.select(
        "delivery_id", unexpected_keys.alias("keys"), "records"
    ).filter(size("keys") > 0)


def schema_signature(
    deliveries: DataFrame,
    records: DataFrame,
    expected: Mapping[str, Any] = EXPECTED_PAYLOAD,
) -> DataFrame:
    """Derive each delivery's schema signature from its payloads, and report observed and header-declared drift.

    The signature is the expected one with each unexpected top-level key appended after a '|'.
    """
    drift = (
        unexpected_key_sets(records, expected)
        .select("delivery_id", "records", posexplode("keys").alias("place", "key"))
        .groupBy("delivery_id")
        .agg(
            sort_array(collect_set("key")).alias("keys"),
            F.sum(when(col("place") == 0, col("records"))).alias("drifted_records"),
        )
    )
    return deliveries.join(drift, "delivery_id", "left").select(
        "delivery_id",
        *BATCH_KEY,
        concat_ws("|", "expected_schema_hash", "keys").alias("derived_signature"),
        zeroifnull("drifted_records").alias("drifted_records"),
        isnotnull("keys").alias("observed_drift"),
        schema_drift().alias("declared_drift"),
    )


def payload_key_profile(
    records: DataFrame, expected: Mapping[str, Any] = EXPECTED_PAYLOAD
) -> DataFrame:
    """Return the record count and batch date range per source, top-level payload key and JSON type."""
    payload = col("payload")
    shapes = _parse_payload_shapes(
        records,
        "source_id",
        when(
            json_text.matches_example_schema(payload, expected), json.dumps(expected)
        ).otherwise(json_text.json_skeleton(payload)),
        count("*").alias("records"),
        F.min("batch_date").alias("first_batch_date"),
        F.max("batch_date").alias("last_batch_date"),
    )
    return (
        shapes.withColumn("key", explode(array_distinct("keys")))
        .groupBy(
            "source_id",
            json_text.string_text(col("key")).alias("payload_key"),
            json_text.value_type(json_text.get_json_member(col("key"))).alias(
                "value_type"
            ),
        )
        .agg(
            F.sum("records").alias("records"),
            F.min("first_batch_date").alias("first_batch_date"),
            F.max("last_batch_date").alias("last_batch_date"),
        )
    )


def _parse_payload_shapes(
    records: DataFrame, group_key: str, shape: Column, *aggregates: Column
) -> DataFrame:
    shapes = records.groupBy(group_key, shape.alias("outline")).agg(*aggregates)
    return json_text.with_json_members(shapes, col("outline"))
