"""Test the smaller batch jobs: registry, repair, file ingestion, incident statuses, serving and databases.

The malformed feed lines are synthetic test data.
"""

import json
from datetime import UTC, datetime
from uuid import uuid4

import pytest

from feedcheck import tables
from feedcheck.operators import reports as report_operators
from feedcheck.plans import incidents as incident_plans
from feedcheck.plans import serving
from feedcheck.plans.incidents import set_incident_status
from feedcheck.plans.ingest import ingest_lines, load_lines
from feedcheck.plans.maintenance import import_tables
from feedcheck.plans.registry import update_registry
from feedcheck.plans.repair import repair_missing_metrics
from feedcheck.queries import reports, reports_sql
from feedcheck.queries.defaults import TODAY
from feedcheck.sources.feed_files import read_batch_folders, read_collected_lines
from feedcheck.sources.folder import Folder
from feedcheck.sources.store import ConcurrentWriteError
from feedcheck.tables import (
    DATA_SOURCES,
    DQ_INCIDENTS,
    DQ_METRICS,
    FEED_RECORDS,
    QUARANTINED_LINES,
)
from tests.builders import DAY, EARLIER, NOW, day, populate_store, make_df
from tests.support import assert_matches_sql, collect_sorted_tuples

LINE = (
    '{"external_record_id":"a","event_ts":"2025-06-01 10:00:00",\t"customer_id":"c",'
    '"amount":1,"status":"ok","payload":{}}'
)
LINE_TIME = datetime(2025, 6, 1, 10, tzinfo=UTC)


def test_registry_updates_are_idempotent_and_do_not_reuse_deleted_source_ids(
    spark, store
):
    populate_store(
        store,
        {
            DATA_SOURCES: [{"source_name": "old", "is_active": False}],
            DQ_METRICS: [{"source_id": 40}],
        },
    )
    updates = [
        {"source_name": "old", "domain": "first"},
        {"source_name": "old", "domain": "second"},
        {"source_name": "old", "domain": None, "expected_daily_records": 0},
        {"source_name": "Old"},
    ]
    for _ in range(2):
        update_registry(store, make_df(spark, tables.SOURCE_UPDATES, updates), NOW)
        assert collect_sorted_tuples(
            store.read(DATA_SOURCES),
            "source_id",
            "source_name",
            "domain",
            "is_active",
            "created_at",
        ) == [
            (1, "old", "second", True, EARLIER),
            (41, "Old", "fleet", True, NOW),
        ]
        assert collect_sorted_tuples(
            store.read(tables.REJECTED_SOURCE_UPDATES), "update_id", "reasons"
        ) == [(3, ["domain: not_null", "expected_daily_records: positive"])]


def test_repair_backfills_valid_batches_once_and_requests_redelivery_of_invalid_batches(
    store,
):
    raw_layer = {
        tables.INGESTION_JOBS: [{"status": "failed"}, {"batch_date": day(1)}],
        tables.RAW_BATCHES: [
            {"job_id": job_id, "batch_date": day(job_id - 1)} for job_id in (1, 2, 3, 4)
        ],
        tables.RAW_RECORDS: [{"batch_id": batch_id} for batch_id in (1, 1, 2, 3, 3)],
    }
    populate_store(
        store,
        {
            DATA_SOURCES: [{"is_active": False}],
            DQ_METRICS: [{"batch_date": day(3)}],
            **raw_layer,
        },
    )
    assert collect_sorted_tuples(
        repair_missing_metrics(store, now=NOW), "batch_date", "total_records"
    ) == [(DAY, 2)]
    assert repair_missing_metrics(store, now=NOW).isEmpty()
    assert collect_sorted_tuples(
        store.read(DQ_METRICS), "batch_date", "calculated_at"
    ) == [(DAY, NOW), (day(3), EARLIER)]
    assert collect_sorted_tuples(
        store.read(DQ_INCIDENTS), "batch_date", "metric_name"
    ) == [(DAY, "failed_jobs_count")]
    assert collect_sorted_tuples(
        store.read(tables.REDELIVERY_REQUESTS), "batch_date", "reason"
    ) == [
        (day(1), "records_differ"),
        (day(2), "no_job"),
    ]


def test_file_ingestion_is_idempotent_and_clears_quarantine_for_corrected_batch(
    spark, store, tmp_path
):
    def ingest(lines_by_source: dict[int, list[str]]):
        root = tmp_path / uuid4().hex
        for source_id, lines in lines_by_source.items():
            partition_dir = root / f"source_id={source_id}" / f"batch_date={DAY}"
            partition_dir.mkdir(parents=True)
            (partition_dir / "records.jsonl").write_text(
                "".join(f"{line}\r\n" for line in lines)
            )
        return collect_sorted_tuples(
            ingest_lines(store, read_batch_folders(spark, str(root))).drop("batch_date")
        )

    for _ in range(2):
        assert ingest({1: [LINE, LINE], 2: [LINE, ""]}) == [
            (1, 2, 0, True, 2, LINE_TIME),
            (2, 2, 1, False, 0, None),
        ]
        quarantined_df = store.read(QUARANTINED_LINES).selectExpr(
            "source_id", "failures.check_name"
        )
        assert collect_sorted_tuples(quarantined_df) == [
            (2, ["not_an_object"]),
            (2, []),
        ]
    existing_files = set(store.read(FEED_RECORDS).inputFiles())
    assert ingest({2: [LINE]}) == [(2, 1, 0, True, 1, LINE_TIME)]
    assert existing_files < set(store.read(FEED_RECORDS).inputFiles())
    assert ingest({2: [LINE]}) == [(2, 1, 0, True, 1, LINE_TIME)]
    assert collect_sorted_tuples(store.read(FEED_RECORDS), "source_id") == [
        (1,),
        (1,),
        (2,),
    ]
    assert store.read(QUARANTINED_LINES).isEmpty()
    assert ingest({1: [LINE, "broken resend"]}) == [(1, 2, 1, False, 0, None)]
    line_ids = [
        collect_sorted_tuples(store.read(table), "line_id")
        for table in (FEED_RECORDS, QUARANTINED_LINES)
    ]
    assert list(map(len, line_ids)) == [3, 2] and len(set(sum(line_ids, []))) == 5


def test_raw_lines_use_same_metrics_and_validation_as_deliveries(spark, store):
    def make_line(**overrides) -> str:
        return json.dumps(json.loads(LINE) | overrides)

    batches = {
        1: [
            LINE,
            make_line(event_ts="2025-06-02T04:30:00+02:00"),
            make_line(external_record_id=7, customer_id=None),
        ],
        2: [LINE, make_line(amount=1e10), "cut off"],
        3: [LINE],
        4: [LINE],
    }
    batches[1].append(
        make_line(external_record_id="c", amount="NaN", payload={"promo": 1})
    )
    lines = [
        {"source_id": source, "line_text": text}
        for source, texts in batches.items()
        for text in texts
    ]
    resolved = {"metric_name": "duplicate_rate", "status": "resolved"}
    populate_store(
        store,
        {
            DATA_SOURCES: [{"expected_daily_records": 5}, {}, {"is_active": False}],
            DQ_INCIDENTS: [resolved],
        },
    )
    empty_metrics = (0, *[None] * 7, 0, 0)
    for ordered_lines in (lines, lines[::-1]):
        assert collect_sorted_tuples(
            load_lines(store, make_df(spark, tables.FEED_LINES, ordered_lines), now=NOW)
        ) == [
            (1, DAY, "loaded", 4, 4, 0.9167, 210.0, 0.25, 0.1, -0.2, True, 0, 5, 1),
            (2, DAY, "invalid", 3, *empty_metrics),
            (3, DAY, "inactive_source", 1, *empty_metrics),
            (4, DAY, "unknown_source", 1, *empty_metrics),
        ]
        quarantined_df = store.read(QUARANTINED_LINES).selectExpr(
            "source_id", "failures.check_name"
        )
        assert collect_sorted_tuples(quarantined_df) == [
            (2, ["not_an_object"]),
            (2, ["out_of_range"]),
            (2, []),
        ]
    assert len(store.snapshot().parts[tables.RAW_RECORDS.name]) == 1
    assert collect_sorted_tuples(store.read(DQ_INCIDENTS), "status") == [("open",)] * 5
    assert collect_sorted_tuples(
        store.read(tables.INGESTION_JOBS), "status", "inserted_records"
    ) == [("success", 4)]


def test_read_collected_lines_preserves_embedded_tabs_and_blank_lines(spark, tmp_path):
    (tmp_path / "lines.txt").write_text(f"5\t1\t{DAY}\t{LINE}\n6\t2\t{DAY}\t\n")
    assert collect_sorted_tuples(read_collected_lines(spark, str(tmp_path))) == [
        (5, 1, DAY, LINE),
        (6, 2, DAY, ""),
    ]


def test_resolve_updates_only_specified_incidents(spark, store):
    resolved = {"source_id": 3, "status": "resolved", "resolved_at": EARLIER}
    existing_incidents = [{}, {"source_id": 2}, {"batch_date": day(1)}, resolved]
    to_resolve_df = make_df(
        spark,
        DQ_INCIDENTS,
        [{"incident_id": incident_id} for incident_id in (1, 4, 99)],
    )
    assert (
        set_incident_status(
            populate_store(store, {DQ_INCIDENTS: existing_incidents}),
            to_resolve_df,
            "resolved",
            NOW,
        )
        == 1
    )
    assert collect_sorted_tuples(
        store.read(DQ_INCIDENTS), "incident_id", "status", "resolved_at"
    ) == [
        (1, "resolved", NOW),
        (2, "open", None),
        (3, "open", None),
        (4, "resolved", EARLIER),
    ]
    with pytest.raises(ValueError, match="muted"):
        set_incident_status(store, to_resolve_df, "muted")


def test_concurrent_breach_prevents_incident_resolution(store, monkeypatch):
    populate_store(store, {DQ_INCIDENTS: [{}], DQ_METRICS: [{"batch_date": day(1)}]})
    find_recovered = incident_plans.recovered_incidents

    def find_recovered_with_concurrent_commit(*inputs):
        populate_store(store, {DQ_METRICS: [{"batch_date": day(1), "null_rate": 1}]})
        return find_recovered(*inputs)

    monkeypatch.setattr(
        incident_plans, "recovered_incidents", find_recovered_with_concurrent_commit
    )
    with pytest.raises(ConcurrentWriteError):
        incident_plans.resolve_recovered(store, clean_batches=1)
    assert collect_sorted_tuples(store.read(DQ_INCIDENTS), "status") == [("open",)]


def test_source_status_mart_derives_each_health_status_from_store(spark, store):
    metrics = [{"source_id": source} for source in (2, 3, 4, 5, 6)]
    metrics += [
        {"source_id": 4, "batch_date": day(1), "schema_drift_flag": True},
        {"source_id": 5, "batch_date": day(-1), "schema_drift_flag": True},
    ]
    incidents = [
        {"source_id": 1, "severity": "critical"},
        {
            "source_id": 2,
            "severity": "critical",
            "status": "acknowledged",
            "batch_date": day(-300),
        },
        {"source_id": 3},
        {"source_id": 5, "severity": "critical", "status": "Open"},
    ]
    populate_store(
        store,
        {
            DATA_SOURCES: [*[{}] * 5, {"is_active": False}],
            DQ_METRICS: metrics,
            DQ_INCIDENTS: incidents,
        },
    )
    assert collect_sorted_tuples(
        reports.mart_source_status(spark, store.root),
        "source_id",
        "status",
        "open_incidents",
    ) == [
        (1, "no_data", 1),
        (2, "critical", 1),
        (3, "warning", 1),
        (4, "warning", 0),
        (5, "healthy", 0),
    ]


def test_run_sql_binds_parameters_and_registers_all_tables_and_marts(
    spark, awkward_dir
):
    reader = Folder(spark, awkward_dir)
    statement = "select source_id from mart_source_status where source_name = :name"
    assert collect_sorted_tuples(
        serving.run_sql(reader, statement, {"name": "o'brien %s"})
    ) == [(4,)]
    # Simulate a SQL injection attempt.
    assert serving.run_sql(reader, statement, {"name": "x' or '1' = '1"}).isEmpty()
    for name in (*serving.MARTS, *(table.name for table in tables.STORED_TABLES)):
        assert not spark.table(name).isEmpty()


def test_dashboard_extracts_match_reports(spark, awkward_dir, tmp_path):
    serving.refresh_dashboard(Folder(spark, awkward_dir), str(tmp_path), TODAY)
    for extract, statement in {
        "source_status": reports_sql.MART_SOURCE_STATUS_SQL,
        "daily_quality": reports_sql.RECENT_QUALITY_SQL,
        "latest_snapshot": reports_sql.LATEST_METRICS_SQL,
        "recent_incidents": reports_sql.RECENT_INCIDENTS_SQL,
    }.items():
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / extract)), awkward_dir, statement
        )


def test_reports_filter_by_source_and_metric(spark, awkward_dir):
    series_df = reports.source_metric_series(
        spark, awkward_dir, source_name="Alpha", metrics=["null_rate"]
    )
    expected_sql = f"from ({reports_sql.SOURCE_METRIC_SERIES_SQL}) where source_name = 'Alpha' and metric_name = 'null_rate'"
    assert_matches_sql(series_df, awkward_dir, expected_sql)
    trend_df = reports.source_trend(spark, awkward_dir, "Alpha")
    assert_matches_sql(
        trend_df,
        awkward_dir,
        f"from ({reports_sql.SOURCE_TREND_SQL}) where source_name = 'Alpha'",
    )
    with pytest.raises(ValueError, match="unknown metrics"):
        reports.source_metric_series(spark, awkward_dir, metrics=["speed"])


def test_incidents_can_be_listed_without_a_limit(spark, awkward_dir):
    incidents_df = report_operators.recent_incidents(
        serving.incident_summary(Folder(spark, awkward_dir)), limit=None
    )
    assert_matches_sql(
        incidents_df,
        awkward_dir,
        reports_sql.RECENT_INCIDENTS_SQL.replace("qualify position <= 200", ""),
    )
