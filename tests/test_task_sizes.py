"""Tests that the number of records per task is bounded, regardless of the number of cores."""

import random
import re
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, spark_partition_id

from feedcheck.operators import joins, task_sizes
from feedcheck.plans.maintenance import compact_tables
from feedcheck.queries import measures
from feedcheck.queries.inputs import read, scratch_store
from feedcheck.session import temporary_settings
from feedcheck.tables import DATA_SOURCES, DELIVERED_RECORDS, DELIVERIES, STORED_TABLES
from tests.builders import make_arrow_table, write_table
from tests.support import collect_sorted_tuples
from tests.test_scaling import get_executed_plan, get_plan

RECORDS = 40_000
REPEATS = 400
TASK_ROWS = 10_000


@pytest.fixture(scope="module")
def bulky_dir(spark, tmp_path_factory) -> str:
    """Write one 40 MB delivery, with synthetic IDs long enough for few records to span several input splits."""
    output_dir = tmp_path_factory.mktemp("bulky")
    rng = random.Random(3)
    ids = [rng.randbytes(500).hex() for _ in range(RECORDS - REPEATS)]
    records = make_arrow_table(
        DELIVERED_RECORDS, ({"external_record_id": id_} for id_ in ids + ids[:REPEATS])
    )
    pq.write_table(
        records,
        output_dir / "delivered_records.parquet",
        row_group_size=1000,
        compression="none",
    )
    write_table(output_dir, DELIVERIES, [{}])
    for table in STORED_TABLES:
        write_table(
            output_dir,
            table,
            [{"expected_daily_records": RECORDS}] if table is DATA_SOURCES else [],
        )
    return str(output_dir)


@pytest.fixture(scope="module")
def one_row_group_dir(bulky_dir, tmp_path_factory) -> str:
    """Copy the `bulky_dir` delivery into a single, unsplittable Parquet row group."""
    output_dir = shutil.copytree(
        bulky_dir, tmp_path_factory.mktemp("one_row_group"), dirs_exist_ok=True
    )
    path = output_dir / "delivered_records.parquet"
    pq.write_table(
        pq.read_table(path), path, row_group_size=RECORDS, compression="none"
    )
    return str(output_dir)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(task_sizes, "MAX_TASK_ROWS", TASK_ROWS)


def count_rows_per_partition(df) -> list[int]:
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def one_core(spark):
    """Return a session with minimal parallelism, so that only data size determines the partition count."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", 1)
    session.conf.set("spark.sql.shuffle.partitions", 1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", False)
    return session


@pytest.mark.parametrize("query", [measures.duplicate_rate, measures.quality_metrics])
def test_id_aggregation_partitions_scale_with_input_size(one_core, bulky_dir, query):
    metrics_df = query(one_core, bulky_dir)
    plan = get_executed_plan(metrics_df)
    shuffle_pattern = r"ShuffleQueryStage.*\n.*Exchange hashpartitioning\(delivery_id\S+ external_record_id\S+ (\d+)\)"
    assert re.findall(shuffle_pattern, plan) == ["3"]
    assert not re.search(rf"AQEShuffleRead coalesced\n.*{shuffle_pattern}", plan)
    assert [row.duplicate_rate for row in metrics_df.collect()] == [REPEATS / RECORDS]


@pytest.mark.parametrize(
    "name, count",
    [
        ("spark.sql.shuffle.partitions", 7),
        ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 2),
    ],
)
def test_session_config_can_increase_or_pin_partition_count(
    one_core, bulky_dir, name, count
):
    read(one_core, bulky_dir, DELIVERED_RECORDS)
    one_core.conf.set(name, count)
    (records_df,) = read(one_core, bulky_dir, DELIVERED_RECORDS)
    assert re.search(
        rf"hashpartitioning\(status\S+ {count}\)",
        get_plan(records_df.groupBy("status").count()),
    )


def test_compaction_does_not_limit_files_to_task_size(one_core, bulky_dir):
    store = scratch_store(one_core, bulky_dir, DELIVERED_RECORDS)
    compact_tables(store, [DELIVERED_RECORDS])
    assert (
        len(
            store.read(DELIVERED_RECORDS).select(input_file_name()).distinct().collect()
        )
        == 1
    )


def test_skips_shuffle_when_partitions_are_within_row_limit(spark):
    for df in (
        spark.range(0),
        spark.range(0, 3 * task_sizes.MAX_TASK_ROWS, numPartitions=3),
    ):
        assert "Exchange" not in get_plan(task_sizes.split_large_partitions(df))


def test_splits_only_large_partitions_and_preserves_duplicates_and_nulls(
    spark, small_tasks
):
    skewed_df = spark.range(0, 90_000, numPartitions=3).filter(
        "id < 100 or id >= 60000"
    )
    input_df = skewed_df.selectExpr("if(id % 50 = 0, null, id div 2) as value")
    split_df = task_sizes.split_large_partitions(input_df)
    smallest_size, *split_sizes = sorted(count_rows_per_partition(split_df))
    assert (
        smallest_size == 100 and len(split_sizes) == 6 and max(split_sizes) <= TASK_ROWS
    )
    assert collect_sorted_tuples(split_df) == collect_sorted_tuples(input_df)


def test_large_row_group_is_repartitioned_before_id_aggregation(
    one_core, one_row_group_dir, small_tasks
):
    metrics_df = measures.quality_metrics(one_core, one_row_group_dir)
    partial_count_pattern = r"HashAggregate\(keys=\[delivery_id\S+ external_record_id\S+ functions=\[partial_count"
    exchange_match = re.search(
        rf"{partial_count_pattern}.*?Exchange ([^\n]*)",
        get_executed_plan(metrics_df),
        re.DOTALL,
    )
    assert exchange_match and re.search(
        r"external_record_id.*, 8\), REPARTITION_BY_NUM", exchange_match[1]
    )
    assert collect_sorted_tuples(metrics_df, "total_records", "duplicate_rate") == [
        (RECORDS, REPEATS / RECORDS)
    ]


@pytest.mark.parametrize("query", [measures.quality_metrics])
def test_partition_splitting_preserves_results(spark, awkward_dir, monkeypatch, query):
    expected = collect_sorted_tuples(query(spark, awkward_dir))
    (records_df,) = read(spark, awkward_dir, DELIVERED_RECORDS)
    monkeypatch.setattr(
        task_sizes, "MAX_TASK_ROWS", max(count_rows_per_partition(records_df)) // 4
    )
    assert collect_sorted_tuples(query(spark, awkward_dir)) == expected != []


def test_hot_key_splitting_scales_with_shuffle_partition_count(one_core, monkeypatch):
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    records_df = one_core.range(0, RECORDS, numPartitions=16).selectExpr(
        "if(id % 5 = 0, 0, id % 1000) as delivery_id"
    )
    wide_shuffle_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "20",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1b",
    }
    with temporary_settings(one_core, wide_shuffle_conf):
        sizes = count_rows_per_partition(
            joins.join_lookup(
                records_df, one_core.range(1000).toDF("delivery_id"), ["delivery_id"]
            )
        )
    assert sum(sizes) == RECORDS and max(sizes) < RECORDS / 10


@pytest.fixture
def no_broadcasts(one_core, small_tasks, monkeypatch):
    """Return a session with automatic broadcasts disabled. The tables are too small to sample, so probe all rows."""
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    one_core.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return one_core


@pytest.mark.parametrize(
    "key",
    ["id % 1000", "case id % 4 when 0 then id % 1000 when 1 then null else 7 end"],
)
def test_bounded_join_shuffles_each_side_once_without_sorting_and_preserves_matches(
    no_broadcasts, key
):
    input_df = no_broadcasts.range(0, RECORDS, numPartitions=2).selectExpr(
        f"{key} as key", "id div 8 as value"
    )
    lookup_df = no_broadcasts.range(1000).selectExpr(
        "int(nullif(id % 900, 3)) as key", "id as label"
    )
    joined_df = joins.join_with_bounded_partitions(
        input_df, lookup_df, ["key"], RECORDS
    )
    plan = get_plan(joined_df)
    assert plan.count("Exchange") == 2 and "Sort" not in plan
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        input_df.join(lookup_df, "key")
    )
    assert max(count_rows_per_partition(joined_df)) <= TASK_ROWS
