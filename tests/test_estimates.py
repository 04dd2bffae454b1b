"""Test sketches and sampling against exact results computed in Python."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import avg, col, count_if, expr, lit, rand, var_pop

from feedcheck.operators import joins, sampling, sketches
from feedcheck.queries import records as queries
from tests.support import collect_rows, read_table_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def records(data_dir) -> list[dict]:
    return read_table_rows(data_dir, "delivered_records")


def group_values_by_key(
    rows: list[dict], value_column: str, *key_columns: str
) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row[value_column])
    return groups


def drop_nulls(values: list) -> list:
    return [value for value in values if value is not None]


def assert_near(estimate: int, values: list, relative_error: float) -> None:
    exact_count = len(set(drop_nulls(values)))
    assert abs(estimate - exact_count) <= relative_error * exact_count


def test_duplicate_rate(spark, data_dir, records):
    ids_by_source = group_values_by_key(records, "external_record_id", "source_id")
    actual = collect_sorted_tuples(queries.approx_duplicate_rate(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids), len(drop_nulls(ids))) for key, ids in ids_by_source.items()
    )
    for source_id, total, non_null_count, distinct_count, rate in actual:
        assert_near(distinct_count, ids_by_source[source_id,], 0.02)
        assert (
            distinct_count <= non_null_count
            and rate == (non_null_count - distinct_count) / total
        )


def test_distinct_customers(spark, data_dir, records):
    customers = group_values_by_key(records, "customer_id", "source_id", "batch_date")
    actual = collect_sorted_tuples(queries.approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(ids)) for key, ids in customers.items()
    )
    for source_id, date, _, daily_count, weekly_count in actual:
        assert_near(daily_count, customers[source_id, date], 0.03)
        assert_near(
            weekly_count,
            sum(
                (customers[source_id, date - timedelta(days=age)] for age in range(7)),
                [],
            ),
            0.03,
        )


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    def compute_coverage(df):
        batch_df = df.selectExpr(
            "1 as source_id",
            "date '2025-06-01' as batch_date",
            "string(id) as customer_id",
        )
        return collect_sorted_tuples(
            sketches.customer_coverage(sketches.daily_customer_sketches(batch_df)).drop(
                "records"
            )
        )

    customers_df = spark.range(100_000, numPartitions=1)
    assert compute_coverage(customers_df) == compute_coverage(
        customers_df.union(customers_df).repartition(5)
    )
    assert compute_coverage(customers_df)[0][2:] == pytest.approx(
        (100_000, 100_000), rel=0.03
    )


def test_delay_quantiles(spark, data_dir, records):
    headers = {
        header["delivery_id"]: header
        for header in read_table_rows(data_dir, "deliveries")
    }
    delays = defaultdict(list)
    for record in records:
        if record["event_ts"] and (header := headers.get(record["delivery_id"])):
            delay = header["received_at"] - record["event_ts"]
            delays[header["source_id"]].append(max(delay.total_seconds(), 0) / 60)
    actual = collect_sorted_tuples(queries.approx_delay_quantiles(spark, data_dir))
    assert [row[0] for row in actual] == sorted(delays)
    for source_id, count, *estimates, max_delay in actual:
        sorted_delays = sorted(delays[source_id])
        assert (count, max_delay) == (
            len(sorted_delays),
            sorted_delays[-1],
        ) and estimates == sorted(estimates)
        for estimate, quantile in zip(
            estimates, sketches.DELAY_QUANTILES.values(), strict=True
        ):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                sorted_delays[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_delays[min(max_rank, count) - 1]
            )


def test_frequent_customers(spark, data_dir, records):
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            queries.approx_frequent_customers(spark, data_dir)
        )
    }
    for (source_id,), customers in group_values_by_key(
        records, "customer_id", "source_id"
    ).items():
        total = len(drop_nulls(customers))
        for customer, count in Counter(drop_nulls(customers)).items():
            if (source_id, customer) in actual:
                estimate, reported_total = actual.pop((source_id, customer))
                assert count >= 0.01 * total and reported_total == total
                assert abs(estimate - count) <= math.ceil(0.005 * total)
            else:
                assert count < 0.02 * total
    assert actual == {}


def test_frequent_customers_are_found_when_cardinality_exceeds_sketch_size(spark):
    customer = expr(
        "case when id % 50 = 0 then 'often' when id % 101 = 1 then 'seldom' else string(id) end"
    )
    records_df = spark.range(500_000).select(
        lit(1).alias("source_id"), customer.alias("customer_id")
    )
    ((_, customer_id, estimate, total),) = collect_sorted_tuples(
        sketches.approx_frequent_customers(records_df)
    )
    assert customer_id == "often" and abs(estimate - 10_000) <= 0.005 * total


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_already_stored(spark, data_dir, records, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    stored_keys = {
        (row["source_id"], row["external_record_id"])
        for row in read_table_rows(data_dir, "raw_records")
    }
    checked_counts = Counter()
    match_counts = Counter()
    for record in records:
        has_id = record["external_record_id"] is not None
        checked_counts[record["delivery_id"]] += has_id
        match_counts[record["delivery_id"]] += (
            has_id
            and (record["source_id"], record["external_record_id"]) in stored_keys
        )
    actual = collect_sorted_tuples(queries.approx_already_stored(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(checked_counts.items())
    assert all(
        match_counts[delivery_id] <= estimate <= count
        for delivery_id, count, estimate in actual
    )
    assert sum(row[2] for row in actual) - match_counts.total() <= 0.005 * (
        checked_counts.total() - match_counts.total()
    )


def test_review_sample_returns_unmodified_incomplete_records(spark, data_dir, records):
    candidates = [
        row
        for row in records
        if None in (row["external_record_id"], row["event_ts"], row["customer_id"])
    ]
    sample = collect_rows(queries.review_sample(spark, data_dir))
    assert Counter(map(repr, sample)) <= Counter(map(repr, candidates))
    sizes = Counter(row["source_id"] for row in candidates)
    assert Counter(row["source_id"] for row in sample) == {
        source: min(size, 20) for source, size in sizes.items()
    }


def test_sample_depends_on_seed_not_row_order(spark):
    df = spark.range(2000).selectExpr("id % 3 as shop", "id % 700 as item")
    sample = collect_sorted_tuples(sampling.sample_per_group(df, ["shop"], 5))
    assert (
        collect_sorted_tuples(
            sampling.sample_per_group(df.orderBy(rand(1)).repartition(5), ["shop"], 5)
        )
        == sample
    )
    assert (
        collect_sorted_tuples(sampling.sample_per_group(df, ["shop"], 5, seed=1))
        != sample
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    df = spark.range(200_000).selectExpr(
        "id div 100 as shop", "if(id % 100 < 60, -1, id) as item"
    )
    counts_df = (
        sampling.sample_per_group(df, ["shop"], 20)
        .groupBy("shop")
        .agg(count_if(col("item") < 0).alias("n"))
    )
    mean, variance = counts_df.agg(avg("n"), var_pop("n")).first()
    # When sampling 20 of 100 rows, 60 of them duplicates, the number of duplicates drawn is hypergeometric.
    assert mean == pytest.approx(12, abs=0.2)
    assert variance == pytest.approx(20 * 0.6 * 0.4 * 80 / 99, rel=0.15)
