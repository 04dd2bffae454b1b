"""Tests for how many times a backfill scans its input records and its store. All test data is synthetic."""

from decimal import Decimal

import pytest

from feedcheck.operators import admission, joins, task_sizes
from feedcheck.plans import backfill, loading
from feedcheck.plans.ids import LAST_IDS
from feedcheck.session import temporary_settings
from feedcheck.sources.store import Transaction
from feedcheck.tables import (
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_METRICS,
    INGESTION_JOBS,
    QUARANTINED_RECORDS,
    RAW_BATCHES,
    RAW_RECORDS,
)
from tests.builders import DAY, NOW, day, populate_store, make_df
from tests.support import collect_sorted_tuples
from tests.test_task_sizes import count_rows_per_partition

# Delivery 1 has a duplicate id and two null ids; delivery 2 is empty. The last two records have no matching header.
HEADERS = [{}, {"batch_date": day(1)}]
DELIVERED_ROWS = [
    *({"external_record_id": record_id} for record_id in ("a", "a", None, None)),
    {"delivery_id": 9},
    {"delivery_id": None},
]


class ReadCounter:
    """DataFrame wrapper that uses an accumulator to count how many times it is scanned."""

    def __init__(self, rows):
        self.size = rows.count()
        self.seen = rows_read = rows.sparkSession.sparkContext.accumulator(0)

        def count_rows(batches):
            for batch in batches:
                rows_read.add(batch.num_rows)
                yield batch

        self.rows = rows.mapInArrow(count_rows, rows.schema)

    @property
    def passes(self) -> float:
        return self.seen.value / self.size


@pytest.fixture
def records(spark) -> ReadCounter:
    return ReadCounter(make_df(spark, DELIVERED_RECORDS, DELIVERED_ROWS))


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


def run(store, records, headers=HEADERS, **options):
    deliveries = make_df(store.spark, DELIVERIES, headers)
    return backfill.run_backfill(
        store, deliveries, records, start=DAY, now=NOW, **options
    )


def test_ids_are_counted_once_across_interrupted_run_and_restart(store, records):
    def interrupt(layer):
        raise KeyboardInterrupt

    populate_store(store, {DATA_SOURCES: [{}]})
    with pytest.raises(KeyboardInterrupt):
        run(store, records.rows, on_published=interrupt)
    assert records.passes <= 3 and store.read(RAW_RECORDS).count() == 4

    passes_by_layer = {}
    run(
        store,
        records.rows,
        on_published=lambda layer: passes_by_layer.update({layer: records.passes}),
    )
    assert (
        passes_by_layer[backfill.QUALITY_LAYER] - passes_by_layer[backfill.RAW_LAYER]
        == 1
    )
    assert collect_sorted_tuples(
        store.read(DQ_METRICS), "total_records", "duplicate_rate"
    ) == [(0, 0), (4, Decimal("0.25"))]


def test_task_sizing_and_skew_detection_add_no_extra_scans(spark, store, monkeypatch):
    monkeypatch.setattr(loading, "MAX_LISTED_IDS", 0)
    records = ReadCounter(
        make_df(
            spark,
            DELIVERED_RECORDS,
            [*DELIVERED_ROWS, {"delivery_id": 3, "payload": None}],
        )
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        run(
            populate_store(store, {DATA_SOURCES: [{}]}),
            records.rows,
            [*HEADERS, {}],
            enforce_constraints=True,
        )
    # One scan each to validate the records, count their ids, write the valid ones and quarantine the invalid ones.
    assert records.passes == 4
    assert (
        store.read(RAW_RECORDS).count(),
        store.read(QUARANTINED_RECORDS).count(),
    ) == (4, 1)


def test_collecting_size_stats_does_not_add_or_drop_deliveries(
    spark, either_join, monkeypatch
):
    monkeypatch.setattr(task_sizes, "MAX_TASK_ROWS", 1)
    edge_cases = [
        {"delivery_id": 1},
        {"delivery_id": 10, "source_id": None},
        dict.fromkeys(DELIVERIES.columns),
    ]
    records = make_df(spark, DELIVERED_RECORDS, DELIVERED_ROWS).coalesce(1)
    sources = make_df(spark, DATA_SOURCES, [{}])
    for headers in ([*HEADERS, *edge_cases], []):
        inputs = make_df(spark, DELIVERIES, headers), records, sources
        assert collect_sorted_tuples(
            loading.take_in(*inputs).screened
        ) == collect_sorted_tuples(admission.validate_deliveries(*inputs))


@pytest.mark.parametrize("hot_id", [1, 2], ids=["with_header", "without_header"])
def test_validation_detects_skewed_delivery_and_oversized_partition(
    spark, monkeypatch, hot_id
):
    monkeypatch.setattr(task_sizes, "MAX_TASK_ROWS", 1000)
    monkeypatch.setattr(joins, "PROBED_SHARE", 1.0)
    records = make_df(
        spark,
        DELIVERED_RECORDS,
        [{"delivery_id": 3}, *[{"delivery_id": hot_id}] * 1000],
    ).coalesce(1)
    deliveries = make_df(spark, DELIVERIES, [{}, {"delivery_id": 3}])
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sizes = loading.take_in(
            deliveries, records, make_df(spark, DATA_SOURCES, [{}])
        ).sizes
        joined = joins.join_with_bounded_partitions(
            records, spark.range(4).toDF("delivery_id"), ["delivery_id"], 1001, sizes
        )
        partition_sizes = count_rows_per_partition(joined)
    assert not sizes.tasks_fit
    assert sum(partition_sizes) == 1001 and max(partition_sizes) < 250


def test_id_assignment_scans_existing_records_once_and_skips_new_records(
    spark, store, monkeypatch
):
    populate_store(store, {DATA_SOURCES: [{}], RAW_RECORDS: [{}]})
    original_scan, counters = Transaction._scan, []

    def counting_scan(txn, table, parts):
        df = original_scan(txn, table, parts)
        if table is not RAW_RECORDS:
            return df
        counters.append(ReadCounter(df))
        return counters[-1].rows

    monkeypatch.setattr(Transaction, "_scan", counting_scan)
    run(store, make_df(spark, DELIVERED_RECORDS, DELIVERED_ROWS))
    assert [(counter.size, counter.passes) for counter in counters] == [(1, 1), (4, 0)]


def test_new_ids_start_after_orphan_ids_and_ignore_null_and_negative_ids(spark, store):
    other_source = {"source_id": 2}
    orphan = {**other_source, "record_pk": 50, "batch_id": 20}
    existing_rows = {
        INGESTION_JOBS: [{**other_source, "job_id": -4}],
        RAW_BATCHES: [{**other_source, "batch_id": 7, "job_id": None}],
        RAW_RECORDS: [
            orphan,
            orphan,
            {**other_source, "record_pk": None, "batch_id": None},
        ],
    }
    run(
        populate_store(store, {DATA_SOURCES: [{}], **existing_rows}),
        make_df(spark, DELIVERED_RECORDS, DELIVERED_ROWS),
    )
    assert collect_sorted_tuples(
        store.read(RAW_BATCHES).filter("source_id = 1"), "job_id", "batch_id"
    ) == [(1, 21), (2, 22)]
    keys = {
        key
        for (key,) in collect_sorted_tuples(
            store.read(RAW_RECORDS).filter("source_id = 1"), "record_pk"
        )
    }
    assert (
        len(keys) == 4
        and min(keys) > 50
        and max(keys) == store.snapshot().notes[LAST_IDS]["record_pk"]
    )


def test_append_raises_when_all_expected_records_are_missing(spark, store, either_join):
    load = loading.plan_load(
        make_df(spark, DELIVERIES, [{}]).selectExpr(
            "*", "2 as total_records", "1 as batch_id"
        ),
        NOW,
    )
    for records in (
        DELIVERED_RECORDS.empty(spark),
        make_df(spark, DELIVERED_RECORDS, [{"delivery_id": 9}]),
    ):
        with pytest.raises(
            loading.InputChangedError, match="wrote 0"
        ), store.transaction() as txn:
            loading.append_records(txn, load, records)
