import math
import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from feedcheck.functions.numbers import round_half_even
from feedcheck.operators import admission, merge, metrics
from feedcheck.tables import DATA_SOURCES, DELIVERED_RECORDS, DELIVERIES, METRICS
from tests.builders import RECEIVED_AT, make_df
from tests.support import collect_rows, collect_sorted_tuples


def before_receipt(**duration):
    return RECEIVED_AT - timedelta(**duration)


def compute_batch_metrics(spark, records, header=None, expected=2) -> dict:
    metrics_df = metrics.quality_metrics(
        make_df(spark, DELIVERIES, [header or {}]),
        make_df(spark, DELIVERED_RECORDS, records),
        make_df(spark, DATA_SOURCES, [{"expected_daily_records": expected}]),
    )
    return metrics_df.select(*METRICS, "total_records").first().asDict()


def test_metrics_for_batch_with_all_defect_types(spark):
    records = [
        {"external_record_id": "k", "event_ts": before_receipt(minutes=200)},
        {
            "external_record_id": "k",
            "event_ts": before_receipt(minutes=45),
            "customer_id": None,
        },
        {"external_record_id": "k", "event_ts": None, "amount": math.nan},
        {"external_record_id": None, "event_ts": None, "status": None},
        {"external_record_id": None, "customer_id": "", "amount": None},
    ]
    assert compute_batch_metrics(
        spark, records, {"schema_hash": "v2", "job_status": "failed"}, expected=8
    ) == {
        "completeness_rate": 0.6667,
        "freshness_lag_minutes": 45.0,
        "duplicate_rate": 0.4,
        "null_rate": 0.32,
        "record_count_delta": -0.375,
        "schema_drift_flag": True,
        "failed_jobs_count": 1,
        "total_records": 5,
    }


def test_empty_batch_uses_worst_case_defaults(spark):
    assert list(compute_batch_metrics(spark, [{"delivery_id": 2}]).values()) == [
        0.0,
        99999.0,
        0.0,
        1.0,
        -1.0,
        False,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("event_ts", "lag"),
    [
        (None, 99999),
        (before_receipt(hours=-1), 0),
        (before_receipt(seconds=90), 1.5),
        (before_receipt(days=100), 144000),
    ],
)
def test_freshness_lag(spark, event_ts, lag):
    assert (
        compute_batch_metrics(spark, [{"event_ts": event_ts}])["freshness_lag_minutes"]
        == lag
    )


def test_duplicate_rate_ignores_ids_repeated_across_deliveries(spark):
    records = [
        {"external_record_id": "k"},
        {"external_record_id": "k", "delivery_id": 2},
    ]
    assert compute_batch_metrics(spark, records)["duplicate_rate"] == 0


@pytest.mark.parametrize("expected", [0, -3])
def test_expected_volume_must_be_positive(spark, expected):
    with pytest.raises(
        PySparkException, match="source 1: expected_daily_records must be above 0"
    ):
        compute_batch_metrics(spark, [{}], expected=expected)


@pytest.mark.parametrize("places", [2, 4])
def test_rounding_matches_python_on_fractions_and_near_ties(spark, places):
    ties = [
        (step + 0.5) / 10**places
        for step in [*range(3000), *range(10**9, 10**9 + 3000)]
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, math.inf)
    ]
    values = [k / n for n in range(1, 400) for k in range(n + 1)] + ties + near_ties
    values += [-value for value in values]
    rounded_df = spark.createDataFrame(pa.table({"x": values})).select(
        "x", round_half_even(col("x"), places).alias("y")
    )
    assert [
        row for row in collect_rows(rounded_df) if row["y"] != round(row["x"], places)
    ] == []


def test_amounts_are_rounded_from_shortest_decimal_representation(spark):
    rng = random.Random(1)
    amounts = [
        float(f"{rng.randrange(-(10**digits), 10**digits)}5e-3")
        for digits in range(1, 12)
        for _ in range(500)
    ]
    records_df = make_df(
        spark,
        DELIVERED_RECORDS,
        [{"amount": amount, "status": repr(amount)} for amount in amounts],
    )
    enriched_df = merge.attach_batch_columns(
        records_df, make_df(spark, DELIVERIES, [{}]).withColumn("batch_id", lit(1))
    )
    for amount_repr, stored_amount in collect_sorted_tuples(
        enriched_df, "status", "amount"
    ):
        assert stored_amount == Decimal(amount_repr).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_table_quality_metrics_supports_arbitrary_schema(spark):
    rows = [
        ("x", 1, 1.0),
        ("x", 1, math.nan),
        ("x", None, 1.0),
        ("x", None, 1.0),
        (None, 1, None),
        (None, 1, 2.0),
    ]
    columns = metrics.MetricColumns(
        identity=("key",), critical=("key",), other=("value",)
    )
    df = spark.createDataFrame(rows, "shop string, key int, value double")
    assert collect_sorted_tuples(
        metrics.table_quality_metrics(df, ["shop"], columns)
    ) == [
        ("x", 4, 0.5, 0.375, 0.25),
        (None, 2, 1.0, 0.25, 0.5),
    ]


def test_classify_deliveries(spark):
    later = RECEIVED_AT + timedelta(hours=1)
    deliveries = [
        {},
        {},
        {"received_at": later},
        {"source_id": 2},
        {"source_id": 9},
        {"source_id": 3},
    ]
    max_valid_amount = math.nextafter(admission.AMOUNT_OVERFLOW, 0)
    records = [
        {"delivery_id": 2, "amount": math.nan, "payload": "not json"},
        {"delivery_id": 2, "amount": -max_valid_amount},
        {"delivery_id": 3, "amount": -admission.AMOUNT_OVERFLOW},
        {"delivery_id": 3, "amount": math.inf, "payload": None},
        {"delivery_id": 4, "payload": None},
    ]
    classified_df = admission.classify_deliveries(
        make_df(spark, DELIVERIES, deliveries),
        make_df(spark, DELIVERED_RECORDS, records),
        make_df(spark, DATA_SOURCES, [{}, {"is_active": False}, {}]),
    )
    assert collect_sorted_tuples(
        classified_df, "delivery_id", "total_records", "bad_records", "verdict"
    ) == [
        (1, 0, 0, "superseded"),
        (2, 2, 0, "accepted"),
        (3, 2, 2, "invalid"),
        (4, 1, 1, "inactive_source"),
        (5, 0, 0, "unknown_source"),
        (6, 0, 0, "accepted"),
    ]
