import math
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from feedcheck import tables
from feedcheck.operators import audits
from feedcheck.plans import backfill, loading
from feedcheck.plans.maintenance import shallow_clone_tables, expire_records
from feedcheck.sources.folder import Folder
from feedcheck.sources.store import Store
from feedcheck.tables import (
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    INGESTION_JOBS,
    QUARANTINED_DELIVERIES,
    QUARANTINED_RECORDS,
    RAW_BATCHES,
    RAW_RECORDS,
)
from tests.builders import (
    DAY,
    EARLIER,
    NOW,
    RECEIVED_AT,
    day,
    populate_store,
    make_duplicate_records,
    make_df,
)
from tests.support import collect_sorted_tuples

RUN_TABLES = (*tables.STORED_TABLES, QUARANTINED_DELIVERIES, QUARANTINED_RECORDS)
GENERATED_ID_COLUMNS = ("job_id", "batch_id", "record_pk", "metric_id", "incident_id")


def run(store, deliveries, records, backfill_fn=backfill.run_backfill, **options):
    input_dfs = make_df(store.spark, DELIVERIES, deliveries), make_df(
        store.spark, DELIVERED_RECORDS, records
    )
    return backfill_fn(
        store, *input_dfs, **{"start": DAY, "days": 3, "now": NOW, **options}
    )


def contents(store, *ignored_columns: str) -> dict:
    return {
        table.name: collect_sorted_tuples(store.read(table).drop(*ignored_columns))
        for table in RUN_TABLES
    }


class TestOnAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def load(spark, awkward_dir, tmp_path_factory):
        reader = Folder(spark, awkward_dir)

        def load(store=None, disturb=lambda records: records, **options):
            if store is None:
                store = Store(spark, str(tmp_path_factory.mktemp("store")))
            if not store.exists():
                shallow_clone_tables(store, reader)
            input_dfs = reader.read(DELIVERIES), disturb(reader.read(DELIVERED_RECORDS))
            return store, backfill.run_backfill(
                store, *input_dfs, **{"start": day(2), "days": 2, "now": NOW, **options}
            )

        return load

    @pytest.fixture(scope="class")
    @staticmethod
    def unbroken(load):
        store, counts = load()
        return store, counts, store.snapshot()

    def test_rerun_is_idempotent_and_does_not_rewrite_records(self, load, unbroken):
        store, counts, initial_snapshot = unbroken
        assert load(store)[1] == counts
        assert contents(store) == contents(initial_snapshot)
        assert (
            store.snapshot().parts[RAW_RECORDS.name]
            == initial_snapshot.parts[RAW_RECORDS.name]
        )

    def test_date_range_backfill_matches_single_day_backfills(self, load, unbroken):
        store, _ = load(start=day(3), days=1)
        load(store, start=day(2), days=1)
        assert contents(store, *GENERATED_ID_COLUMNS) == contents(
            unbroken[2], *GENERATED_ID_COLUMNS
        )
        duplicate_keys_df = audits.audit_unique_keys(store.read)
        assert duplicate_keys_df.filter("key_name = 'primary'").isEmpty()

    def test_restart_matches_uninterrupted_run(self, load, unbroken, store):
        def interrupt_run(layer):
            raise KeyboardInterrupt

        with pytest.raises(KeyboardInterrupt):
            load(store, on_published=interrupt_run)
        assert store.read(RAW_RECORDS).count() == unbroken[2].read(RAW_RECORDS).count()
        assert store.read(DQ_METRICS).filter(col("calculated_at") == NOW).isEmpty()
        assert load(store)[1] == unbroken[1]
        assert contents(store, "record_pk") == contents(unbroken[2], "record_pk")

    def test_task_retries_after_emitting_rows_do_not_change_output(
        self, load, unbroken
    ):
        def fail_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

        store, counts = load(
            disturb=lambda records: records.mapInArrow(
                fail_first_attempt, records.schema
            )
        )
        assert counts == unbroken[1]
        assert contents(store, "record_pk") == contents(unbroken[2], "record_pk")

    def test_loaded_batches_reconcile(self, unbroken):
        snapshot = unbroken[2]
        discrepancies_df = audits.reconcile_store(
            *map(snapshot.read, (INGESTION_JOBS, RAW_BATCHES, RAW_RECORDS, DQ_METRICS)),
            DAY,
        )
        loaded_batches_df = snapshot.read(RAW_BATCHES).filter(col("created_at") == NOW)
        assert (
            loaded_batches_df.join(
                snapshot.read(INGESTION_JOBS), ["job_id", *tables.BATCH_KEY]
            ).count()
            == unbroken[1].jobs
            > 0
        )
        assert discrepancies_df.join(
            loaded_batches_df, list(tables.BATCH_KEY)
        ).isEmpty()


def test_empty_redelivery_clears_error_and_records_but_leaves_incidents_open(store):
    populate_store(store, {DATA_SOURCES: [{}]})
    failed_delivery = {"job_status": "failed", "error_message": "cut off"}
    assert run(store, [failed_delivery], [{}, {}]) == backfill.RunCounts(
        jobs=1, records=2, metrics=1, incidents=1
    )
    assert run(store, [failed_delivery, {}], [{}, {}]) == backfill.RunCounts(
        jobs=1, records=0, metrics=1, incidents=4
    )
    daily_cutoff = datetime(2025, 6, 2, 6, tzinfo=UTC)
    assert collect_sorted_tuples(store.read(INGESTION_JOBS)) == [
        (1, 1, DAY, daily_cutoff, RECEIVED_AT, "success", None, 0)
    ]
    assert store.read(RAW_RECORDS).isEmpty()
    assert ("failed_jobs_count", "open") in collect_sorted_tuples(
        store.read(DQ_INCIDENTS), "metric_name", "status"
    )


def test_corrected_records_in_same_delivery_overwrite_originals(store):
    populate_store(store, {DATA_SOURCES: [{}]})
    run(store, [{}], [{"external_record_id": "k", "amount": 1.0}] * 2)
    run(store, [{}], [{"external_record_id": "k", "amount": 2.0}] * 2)
    assert collect_sorted_tuples(store.read(RAW_RECORDS), "amount") == [(2,), (2,)]


def test_backfill_restores_expired_records(store):
    imported_batch = {"delivery_id": None, "source_id": 2}
    batch_headers = [{**imported_batch, "batch_date": day(offset)} for offset in (0, 1)]
    undated_records = [
        {"batch_id": batch_id, "batch_date": None, "status": f"adopted {batch_id}"}
        for batch_id in (1, 2)
    ]
    populate_store(
        store,
        {DATA_SOURCES: [{}], RAW_BATCHES: batch_headers, RAW_RECORDS: undated_records},
    )
    inputs = [{}, {"batch_date": day(1)}], [
        {"status": "loaded 1"},
        {"delivery_id": 2, "status": "loaded 2"},
    ]
    run(store, *inputs)
    expire_records(store, day(1))
    assert collect_sorted_tuples(store.read(RAW_RECORDS), "status") == [
        ("adopted 2",),
        ("loaded 2",),
    ]
    assert store.read(RAW_BATCHES).count() == 4
    run(store, *inputs)
    assert collect_sorted_tuples(store.read(RAW_RECORDS), "status") == [
        ("adopted 2",),
        ("loaded 1",),
        ("loaded 2",),
    ]


def test_existing_incidents_are_updated_or_reopened(store):
    statuses = ["open", "acknowledged", "resolved", "muted"]
    existing_incidents = [
        {
            "source_id": source_id,
            "status": incident_status,
            "severity": "critical",
            "resolved_at": EARLIER,
        }
        for source_id, incident_status in enumerate(statuses, 1)
    ]
    non_recurring_incident = {"metric_name": "duplicate_rate", "status": "resolved"}
    populate_store(
        store,
        {
            DATA_SOURCES: [{}] * 5,
            DQ_INCIDENTS: [*existing_incidents, non_recurring_incident],
        },
    )
    records = [
        {"delivery_id": n, "status": status}
        for n in range(1, 6)
        for status in (None, "x")
    ]
    run(store, [{"source_id": n} for n in range(1, 6)], records)
    assert collect_sorted_tuples(
        store.read(DQ_INCIDENTS),
        "source_id",
        "status",
        "severity",
        "opened_at",
        "resolved_at",
    ) == [
        (1, "open", "warning", EARLIER, EARLIER),
        (1, "resolved", "warning", EARLIER, None),
        (2, "acknowledged", "warning", EARLIER, EARLIER),
        (3, "open", "warning", EARLIER, EARLIER),
        (4, "muted", "warning", EARLIER, EARLIER),
        (5, "open", "warning", NOW, None),
    ]


def test_invalid_delivery_is_fully_quarantined_and_does_not_supersede_valid_delivery(
    store,
):
    populate_store(store, {DATA_SOURCES: [{}]})
    records = [
        {},
        {"delivery_id": 2},
        {"delivery_id": 2, "payload": None, "amount": math.inf},
    ]
    assert run(store, [{}, {}], records).records == 1
    expected_reasons = [
        {"reason": "null_payload", "records": 1},
        {"reason": "amount_out_of_range", "records": 1},
    ]
    assert collect_sorted_tuples(
        store.read(QUARANTINED_DELIVERIES), "delivery_id", "bad_records", "reasons"
    ) == [(2, 1, expected_reasons)]
    assert collect_sorted_tuples(
        store.read(QUARANTINED_RECORDS), "external_record_id", "reasons"
    ) == [
        ("r2", []),
        ("r3", ["null_payload", "amount_out_of_range"]),
    ]


def test_strict_backfill_stops_at_first_invalid_batch_and_reports_all_its_failures(
    store,
):
    populate_store(store, {DATA_SOURCES: [{}, {}]})
    deliveries = [
        {"source_id": source_id, "batch_date": day(offset)}
        for offset in (0, 1)
        for source_id in (1, 2)
    ]
    records = [
        {"delivery_id": 3, "payload": None},
        {"delivery_id": 3, "amount": 1e10},
        {"delivery_id": 4, "payload": None},
    ]
    result = run(store, deliveries, records, backfill.run_strict_backfill)
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(
            result.outcomes, "delivery_id", "outcome"
        )
    ]
    assert outcomes == ["stored", "stored", "refused", "not_reached"]
    assert dict(result.refused.reasons) == {"null_payload": 1, "amount_out_of_range": 1}
    assert collect_sorted_tuples(store.read(QUARANTINED_DELIVERIES), "delivery_id") == [
        (3,)
    ]
    for table in (INGESTION_JOBS, RAW_BATCHES, DQ_METRICS, DQ_INCIDENTS):
        assert set(collect_sorted_tuples(store.read(table), "batch_date")) == {(DAY,)}


def test_records_changed_mid_run_are_not_published(spark, store, monkeypatch):
    original_take_in = loading.take_in

    def ingest_and_drop_record(*inputs):
        ingest_result = original_take_in(*inputs)
        return replace(ingest_result, records=ingest_result.records.limit(1))

    monkeypatch.setattr(loading, "take_in", ingest_and_drop_record)
    with pytest.raises(
        loading.InputChangedError, match="inspected 2 records but wrote 1"
    ):
        run(populate_store(store, {DATA_SOURCES: [{}]}), [{}], [{}, {}])
    assert store.snapshot().version == 1


def test_reset_preserves_only_source_registry(store):
    populate_store(store, {table: [{}] for table in RUN_TABLES})
    run(store, [{"batch_date": day(1)}], [{}, {}], reset=True)
    assert [store.read(table).count() for table in RUN_TABLES] == [
        1,
        1,
        1,
        2,
        1,
        0,
        0,
        0,
    ]
    assert collect_sorted_tuples(store.read(DQ_METRICS), "metric_id", "batch_date") == [
        (1, day(1))
    ]


def test_default_range_is_thirty_days_ending_yesterday(store):
    populate_store(store, {DATA_SOURCES: [{}]})
    dates = [NOW.date() - timedelta(days=days_ago) for days_ago in (31, 30, 1, 0)]
    run(
        store,
        [{"batch_date": date} for date in dates],
        [],
        start=None,
        days=backfill.DEFAULT_DAYS,
    )
    assert collect_sorted_tuples(store.read(DQ_METRICS), "batch_date") == [
        (dates[1],),
        (dates[2],),
    ]


def test_enforced_constraints_quarantine_violations_once_with_actual_values(
    spark, store
):
    populate_store(store, {DATA_SOURCES: [{"expected_daily_records": 1}]})
    duplicate_id_deliveries = [
        {"delivery_id": 6, "batch_date": day(offset)} for offset in (1, 2)
    ]
    deliveries = make_df(
        spark,
        DELIVERIES,
        [
            {},
            {},
            {"job_status": "FAILED"},
            {},
            {"schema_hash": None},
            *duplicate_id_deliveries,
        ],
    )
    stale_record = {
        "delivery_id": 4,
        "event_ts": RECEIVED_AT - timedelta(minutes=10**8),
    }
    records = make_df(
        spark, DELIVERED_RECORDS, [{}, {"delivery_id": 3}, stale_record]
    ).union(make_duplicate_records(spark, 100_001, 2))
    for _ in range(2):
        counts = backfill.run_backfill(
            store, deliveries, records, start=DAY, enforce_constraints=True, now=NOW
        )
        assert counts == backfill.RunCounts(jobs=1, records=1, metrics=1, incidents=0)
        assert collect_sorted_tuples(
            store.read(tables.CONSTRAINT_VIOLATIONS),
            "delivery_id",
            "column_name",
            "found_value",
        ) == [
            (2, "record_count_delta", "100000.0"),
            (3, "job_status", "FAILED"),
            (4, "freshness_lag_minutes", "1.0E8"),
            (5, "schema_hash", None),
            *[(6, "delivery_id", "6")] * 2,
        ]
        assert store.read(QUARANTINED_RECORDS).count() == 100_003
    outcomes = collect_sorted_tuples(
        backfill.get_delivery_outcomes(store.snapshot(), deliveries),
        "delivery_id",
        "verdict",
    )
    expected = [
        "loaded",
        "overflow",
        "bad_status",
        "overflow",
        "missing_value",
        "repeated_key",
    ]
    assert dict(outcomes) == dict(enumerate(expected, 1))


def test_orphan_records_expire_by_created_at(store):
    orphan_records = [
        {"batch_id": 8, "batch_date": None},
        {"batch_id": 9, "batch_date": None, "created_at": NOW},
    ]
    populate_store(
        store, {RAW_RECORDS: [*orphan_records, {"batch_id": 10, "created_at": NOW}]}
    )
    expire_records(store, day(1))
    assert collect_sorted_tuples(store.read(RAW_RECORDS), "batch_id") == [(9,)]
    expire_records(store, day(2000))
    assert store.read(RAW_RECORDS).isEmpty()


@pytest.mark.parametrize("listed", [1, 100])
def test_delivery_filter_returns_same_records_above_and_below_id_limit(
    spark, monkeypatch, listed
):
    monkeypatch.setattr(loading, "MAX_LISTED_IDS", listed)
    records = make_df(
        spark,
        DELIVERED_RECORDS,
        [{"delivery_id": delivery_id} for delivery_id in (-5, 1, 2, 2, 3, 4, None)],
    )
    deliveries = make_df(
        spark,
        DELIVERIES,
        [{"delivery_id": delivery_id} for delivery_id in (-5, 2, 4, 4, None)],
    )
    assert collect_sorted_tuples(
        loading.filter_records_by_delivery(deliveries, records), "delivery_id"
    ) == [(-5,), (2,), (2,), (4,)]


@pytest.mark.parametrize(
    ("source", "options", "complaint"),
    [
        ({}, {"days": 0}, "days must be at least 1"),
        ({"is_active": False}, {}, "no active source"),
        ({"expected_daily_records": 0}, {}, "expected_daily_records must be above 0"),
    ],
)
def test_rejects_invalid_configuration_before_writing(
    store, source, options, complaint
):
    populate_store(store, {DATA_SOURCES: [source]})
    with pytest.raises(ValueError, match=complaint):
        run(store, [{}], [{}], reset=True, **options)
    assert store.snapshot().version == 1


def test_rejects_records_with_extra_column(spark, store):
    records = make_df(spark, DELIVERED_RECORDS, [{}]).withColumn("channel", lit("web"))
    with pytest.raises(tables.SchemaError, match="channel"):
        backfill.run_backfill(
            populate_store(store, {DATA_SOURCES: [{}]}),
            make_df(spark, DELIVERIES, [{}]),
            records,
        )
