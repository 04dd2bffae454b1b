"""Scalability tests for query plans and for code paths that only run on large inputs."""

import io
import random
import re
from contextlib import redirect_stdout
from fractions import Fraction

import pytest
from pyspark.sql.functions import (
    desc,
    lit,
    monotonically_increasing_id,
    repeat,
    spark_partition_id,
)

from feedcheck.operators import joins, shifts
from feedcheck.operators.ranking import exact_quantiles, with_row_number
from feedcheck.queries import (
    checks,
    history,
    learning,
    measures,
    records,
    records_sql,
    reports,
    runs,
    streams,
)
from feedcheck.queries.inputs import read
from feedcheck.session import temporary_settings
from feedcheck.tables import DELIVERED_RECORDS, RAW_RECORDS, RETIRED_BATCHES
from tests.builders import DAY, make_df
from tests.support import assert_matches_sql, collect_sorted_tuples

# Disable broadcast joins and partition coalescing so that small test data is planned like a large dataset.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_plan(df) -> str:
    full_metadata = temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": 2000}
    )
    with full_metadata, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def get_executed_plan(df) -> str:
    df.collect()
    return get_plan(df).split("== Initial Plan ==")[0]


@pytest.fixture
def as_if_large(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    with temporary_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def lopsided_records(spark):
    """Return skewed records, half of them in delivery 0. Each record has a unique id, status and amount."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 400) as delivery_id",
        "delivery_id as source_id",
        f"date '{DAY}' as batch_date",
        "md5(string(id)) as external_record_id",
        "timestamp_seconds(id) as event_ts",
        "'guest' as customer_id",
        "id / 7 as amount",
        "external_record_id as status",
        "'{}' as payload",
    )


@pytest.mark.parametrize(
    "query",
    [
        measures.quality_metrics,
        measures.build_incidents,
        measures.backfill_grid,
        checks.conform_records,
        checks.payload_key_profile,
        checks.threshold_what_if,
        reports.mart_source_status,
        records.review_sample,
        records.status_mix_shift,
        history.incident_backlog,
        history.recovered_incidents,
    ],
)
def test_plans_avoid_python_udfs_cross_joins_and_unpartitioned_windows(
    spark, sample_dir, query
):
    plan = get_plan(query(spark, sample_dir))
    assert not re.search("Python|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_metric_queries_prune_unused_columns(spark, sample_dir):
    assert "payload" not in get_plan(measures.quality_metrics(spark, sample_dir))
    lag_plan = get_plan(measures.freshness_lag(spark, sample_dir))
    assert (
        lag_plan.count("delivered_records") == 1
        and "external_record_id" not in lag_plan
    )


@pytest.mark.parametrize(
    "query",
    [checks.conform_records, checks.validation_failures, checks.schema_signature],
)
def test_json_is_parsed_once_per_row(spark, sample_dir, query):
    assert get_plan(query(spark, sample_dir)).count("from_json") == 1


def test_date_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "GreaterThanOrEqual(batch_date,2025-04-06)" in get_plan(
        reports.latest_metrics(spark, sample_dir)
    )


def test_review_sample_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .*Partial", get_plan(records.review_sample(spark, sample_dir))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, lopsided_records, how):
    df = lopsided_records.selectExpr("nullif(delivery_id, 3) as delivery_id", "amount")
    lookup = spark.range(300).selectExpr("int(id % 200) as delivery_id", "id as note")
    assert collect_sorted_tuples(
        joins.join_lookup(df, lookup, ["delivery_id"], how)
    ) == collect_sorted_tuples(df.join(lookup, "delivery_id", how))


@pytest.mark.parametrize("first_key", [0, 1], ids=["matched", "unmatched"])
def test_hot_key_with_identical_rows_is_salted_without_aqe(
    spark, as_if_large, lopsided_records, first_key
):
    lookup = spark.range(first_key, 400).toDF("delivery_id")
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = joins.join_lookup(
            lopsided_records.select("delivery_id"), lookup, ["delivery_id"], "left"
        )
        partition_sizes = [
            size
            for _, size in collect_sorted_tuples(
                joined.groupBy(spark_partition_id().alias("task")).count()
            )
        ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 20_000


def test_salted_join_preserves_column_pruning(spark, as_if_large, sample_dir):
    (delivered,) = read(spark, sample_dir, DELIVERED_RECORDS)
    plan = get_plan(
        joins.join_lookup(
            delivered, spark.range(9).toDF("source_id"), ["source_id"]
        ).select("amount")
    )
    assert "_salt" in plan and "payload" not in plan


def test_status_mix_shift_avoids_joins_for_high_cardinality_statuses(lopsided_records):
    shift = shifts.status_mix_shift(lopsided_records)
    assert "Join" not in get_executed_plan(shift)
    assert collect_sorted_tuples(
        shift.where("source_id = 0"), "records", "new_statuses"
    ) == [(30_000, 30_000)]


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)

    def is_broadcast(text_length: int) -> bool:
        lookup = spark.range(1000).withColumn("text", repeat(lit("x"), text_length))
        joined = joins.join_lookup(spark.range(10_000), lookup, ["id"])
        return "broadcast" in joined._jdf.queryExecution().analyzed().toString()

    assert is_broadcast(10) and not is_broadcast(100)
    for threshold, should_broadcast in {"1m": True, "1k": False, "-1": False}.items():
        with temporary_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        ):
            assert is_broadcast(10) == is_broadcast(100) == should_broadcast


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered = with_row_number(
        spark.range(5000).selectExpr("id", "least(id % 7, 2) as rank"),
        ["rank", desc("id")],
    )
    assert numbered.rdd.getNumPartitions() > 1
    expected = sorted(range(5000), key=lambda row_id: (min(row_id % 7, 2), -row_id))
    assert collect_sorted_tuples(numbered, "position", "id") == list(
        enumerate(expected, 1)
    )


def test_quantiles_are_exact_for_group_spanning_partitions(spark, as_if_large):
    rng = random.Random(8)
    groups = {
        name: [rng.randrange(300) for _ in range(size)]
        for name, size in (("a", 1), ("b", 4000), ("c", 20))
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"half": Fraction(1, 2), "most": Fraction(19, 20)}
    result = exact_quantiles(
        spark.createDataFrame(rows, "name string, value int"),
        ["name"],
        "value",
        quantiles,
    )
    assert collect_sorted_tuples(result) == [
        (
            name,
            *(
                sorted(values)[-(-len(values) * quantile // 1) - 1]
                for quantile in quantiles.values()
            ),
        )
        for name, values in groups.items()
    ]


def test_sliced_amount_distribution_shift_matches_sql(spark, as_if_large, data_dir):
    result = shifts.amount_distribution_shift(
        *read(spark, data_dir, DELIVERED_RECORDS), large_pair_rows=40
    )
    assert_matches_sql(result, data_dir, records_sql.AMOUNT_DISTRIBUTION_SHIFT_SQL)


@pytest.mark.parametrize(
    "query",
    [
        runs.resume_stopped_run,
        records.duplicate_id_report,
        records.redelivery_diff,
        records.id_collision_groups,
        history.shared_outage_groups,
        learning.incident_root_causes,
        streams.stream_duplicate_ids,
    ],
)
def test_results_are_unchanged_with_broadcast_disabled(
    spark, awkward_dir, request, query
):
    baseline = collect_sorted_tuples(query(spark, awkward_dir))
    request.getfixturevalue("as_if_large")
    assert collect_sorted_tuples(query(spark, awkward_dir)) == baseline != []


@pytest.mark.parametrize(
    "query", [reports.open_incident_queue, records.id_collision_groups]
)
def test_results_are_unchanged_after_losing_shuffle_files_and_cached_blocks(
    spark, as_if_large, awkward_dir, query
):
    result = query(spark, awkward_dir)
    before = collect_sorted_tuples(result)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    assert collect_sorted_tuples(result) == before


@pytest.fixture
def store_with_retired_batches(spark, store, lopsided_records):
    """Return a store with batches 1 and 3 (150 records each) retired, plus a retired null id that matches no rows."""
    raw_columns = {
        "record_pk": monotonically_increasing_id(),
        "batch_id": "delivery_id",
        "created_at": "event_ts",
    }
    with store.transaction() as txn:
        txn.append(RAW_RECORDS, lopsided_records.withColumns(raw_columns))
        txn.append(
            RETIRED_BATCHES,
            make_df(spark, RETIRED_BATCHES, [{"batch_id": n} for n in (1, 3, 3, None)]),
        )
    return store


def test_small_set_of_retired_batches_is_filtered_without_shuffle(
    store_with_retired_batches,
):
    records = store_with_retired_batches.read(RAW_RECORDS)
    assert "hashpartitioning" not in get_plan(records)
    assert records.count() == 59_700


def test_skewed_batch_is_salted_when_retired_batches_cannot_be_broadcast(
    as_if_large, store_with_retired_batches
):
    records = store_with_retired_batches.read(RAW_RECORDS)
    sizes = [
        size
        for _, size in records.withColumn("task", spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(sizes) == 59_700 and max(sizes) < 15_000
    assert records.where("batch_id in (1, 3)").isEmpty()
    assert records.columns == RAW_RECORDS.columns
    assert "EqualTo(source_id,7)" in get_plan(records.where("source_id = 7"))
