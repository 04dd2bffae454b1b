"""Tests for streaming jobs across crashes, micro-batch replays and restarts."""

import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from feedcheck import tables
from feedcheck.operators.calendar import DateRange
from feedcheck.queries import measures, streams, streams_sql
from feedcheck.queries.defaults import RUN_PERIOD
from feedcheck.session import temporary_settings
from feedcheck.sources.files import Location
from feedcheck.sources.folder import Folder
from feedcheck.streaming import boards, duplicates, feeds, loading, records, sinks
from feedcheck.streaming.replay import StreamReplayer
from feedcheck.tables import (
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    FEED_LINES,
)
from tests import plain_json
from tests.builders import (
    DAY,
    NOW,
    RECEIVED_AT,
    make_arrow_table,
    day,
    populate_store,
    make_duplicate_records,
    make_df,
    write_table,
)
from tests.support import assert_matches_sql, read_table_rows, collect_sorted_tuples


class LandingZone:
    """Per-table input directories where tests write Parquet files for a streaming file source."""

    def __init__(self, spark, root: Path):
        self.spark, self.root = spark, root

    def path(self, table) -> Path:
        (self.root / table.name).mkdir(exist_ok=True)
        return self.root / table.name

    def drop(self, table, rows) -> None:
        pq.write_table(
            make_arrow_table(table, rows), self.path(table) / f"{uuid4().hex}.parquet"
        )

    def stream(self, table):
        return self.spark.readStream.schema(table.ddl).parquet(str(self.path(table)))


def run_available_now(writer) -> None:
    writer.trigger(availableNow=True).start().awaitTermination()


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


@pytest.fixture
def run_with_crash(landing, awkward_dir, monkeypatch):
    """Run a job on half of each table, crash right after it commits to the store, then restart it on the rest."""
    original_create_text = Location.create_text

    def commit_and_crash(location, text):
        original_create_text(location, text)
        raise OSError("power cut")

    def run(build_writer, *input_tables):
        rows_by_table = {
            table: read_table_rows(awkward_dir, table.name) for table in input_tables
        }
        for table in input_tables:
            random.Random(1).shuffle(rows_by_table[table])
            landing.drop(table, rows_by_table[table][::2])
        writer = build_writer(*map(landing.stream, input_tables))
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(Location, "create_text", commit_and_crash)
            run_available_now(writer)
        for table in input_tables:
            landing.drop(table, rows_by_table[table][1::2])
        run_available_now(build_writer(*map(landing.stream, input_tables)))

    return run


def test_record_metrics_recover_after_crash(run_with_crash, store, awkward_dir):
    run_with_crash(
        lambda stream_df: records.track_record_metrics(stream_df, store),
        DELIVERED_RECORDS,
    )
    result = store.read(records.LIVE_RECORD_METRICS).drop("version")
    assert_matches_sql(result, awkward_dir, streams_sql.RECORD_METRICS_SQL)


def test_event_hours_recover_after_crash(run_with_crash, store, awkward_dir):
    run_with_crash(
        lambda stream_df: records.track_event_hours(stream_df, store), DELIVERED_RECORDS
    )
    result = store.read(records.LIVE_EVENT_HOURS).drop("version")
    assert_matches_sql(result, awkward_dir, streams_sql.EVENT_HOURS_SQL)


def test_freshness_recovers_after_crash(run_with_crash, store, awkward_dir):
    run_with_crash(
        lambda *stream_dfs: records.track_freshness(*stream_dfs, store),
        DELIVERIES,
        DELIVERED_RECORDS,
    )
    result = store.read(records.LIVE_FRESHNESS).drop("version")
    assert_matches_sql(result, awkward_dir, streams_sql.DELIVERY_FRESHNESS_SQL)


def test_duplicates_are_flagged_exactly_once_after_crash(
    run_with_crash, spark, store, awkward_dir
):
    run_with_crash(
        lambda stream_df: duplicates.flag_duplicate_ids(stream_df, store),
        DELIVERED_RECORDS,
    )
    assert_matches_sql(
        duplicates.compute_duplicate_rates(store.snapshot()),
        awkward_dir,
        streams_sql.DUPLICATE_IDS_SQL,
    )
    delivered = Folder(spark, awkward_dir).read(DELIVERED_RECORDS)
    deduplicated = delivered.exceptAll(store.read(duplicates.REPEATED_RECORDS)).dropna(
        subset=["external_record_id"]
    )
    assert {
        count
        for *_, count in collect_sorted_tuples(
            deduplicated.groupBy("delivery_id", "external_record_id").count()
        )
    } == {1}


def test_each_line_is_routed_to_exactly_one_output_after_crash(
    run_with_crash, store, awkward_dir
):
    run_with_crash(lambda lines: feeds.validate_feed(lines, store), FEED_LINES)
    ids_by_invalid_flag = defaultdict(list)
    for line in read_table_rows(awkward_dir, "feed_lines"):
        ids_by_invalid_flag[
            bool(plain_json.validate_line(line["line_text"])[1])
        ].append((line["line_id"],))
    assert collect_sorted_tuples(store.read(tables.FEED_RECORDS), "line_id") == sorted(
        ids_by_invalid_flag[False]
    )
    assert collect_sorted_tuples(
        store.read(tables.QUARANTINED_LINES), "line_id"
    ) == sorted(ids_by_invalid_flag[True])


def test_source_status_recovers_after_crash(run_with_crash, spark, store, awkward_dir):
    sources = Folder(spark, awkward_dir).read(DATA_SOURCES)
    run_with_crash(
        lambda *stream_dfs: boards.track_source_status(*stream_dfs, sources, store),
        DQ_METRICS,
        DQ_INCIDENTS,
    )
    assert_matches_sql(
        store.read(boards.LIVE_SOURCE_STATUS).drop("version"),
        awkward_dir,
        streams_sql.HEALTH_BOARD_SQL,
    )


def test_delivery_gaps_recover_after_crash(run_with_crash, spark, store, awkward_dir):
    sources = Folder(spark, awkward_dir).read(DATA_SOURCES)
    run_with_crash(
        lambda headers: boards.track_delivery_gaps(headers, sources, RUN_PERIOD, store),
        DELIVERIES,
    )
    assert_matches_sql(
        boards.read_delivery_gaps(store.snapshot()),
        awkward_dir,
        streams_sql.DELIVERY_GAPS_SQL,
    )


def test_incidents_are_idempotent_across_crash_and_replayed_metrics(
    run_with_crash, landing, store, awkward_dir
):
    populate_store(
        store,
        {
            table: read_table_rows(awkward_dir, table.name)
            for table in (DATA_SOURCES, DQ_INCIDENTS)
        },
    )
    run_with_crash(
        lambda metrics: loading.raise_incidents(metrics, store, now=NOW), DQ_METRICS
    )
    incidents = store.read(DQ_INCIDENTS)
    assert_matches_sql(
        incidents.drop("incident_id", "details"),
        awkward_dir,
        streams_sql.REEVALUATED_INCIDENTS_SQL,
    )
    assert incidents.select("incident_id").distinct().count() == incidents.count()
    landing.drop(DQ_METRICS, read_table_rows(awkward_dir, "dq_metrics") * 2)
    run_available_now(
        loading.raise_incidents(landing.stream(DQ_METRICS), store, now=NOW)
    )
    assert collect_sorted_tuples(store.read(DQ_INCIDENTS)) == collect_sorted_tuples(
        incidents
    )


def test_deliveries_are_loaded_exactly_once_after_crash(
    run_with_crash, store, awkward_dir
):
    populate_store(store, {DATA_SOURCES: read_table_rows(awkward_dir, "data_sources")})
    records_path = f"{awkward_dir}/delivered_records.parquet"
    run_with_crash(
        lambda headers: loading.load_deliveries(headers, records_path, store, now=NOW),
        DELIVERIES,
    )
    batch_counts = store.read(tables.RAW_RECORDS).groupBy("batch_id").count()
    batch_counts = batch_counts.join(store.read(tables.RAW_BATCHES), "batch_id", "full")
    expected_sql = f"select delivery_id, nullif(total_records, 0) as count from ({streams_sql.LOADED_METRICS_SQL})"
    assert_matches_sql(
        batch_counts.select("delivery_id", "count"), awkward_dir, expected_sql
    )


def test_older_or_invalid_delivery_does_not_overwrite_stored_delivery(landing, store):
    populate_store(store, {DATA_SOURCES: [{}]})
    arrivals = [(5, {}, 1), (1, {}, 1), (9, {"payload": None}, 1), (5, {}, 4)]
    for delivery_id, (hours, record, expected_id) in enumerate(arrivals, 1):
        landing.drop(
            DELIVERED_RECORDS,
            [{"delivery_id": delivery_id, "status": str(delivery_id), **record}],
        )
        landing.drop(
            DELIVERIES,
            [
                {
                    "delivery_id": delivery_id,
                    "received_at": RECEIVED_AT + timedelta(hours=hours),
                }
            ]
            * 2,
        )
        run_available_now(
            loading.load_deliveries(
                landing.stream(DELIVERIES), str(landing.path(DELIVERED_RECORDS)), store
            )
        )
        assert collect_sorted_tuples(store.read(tables.RAW_RECORDS), "status") == [
            (str(expected_id),)
        ]
    assert collect_sorted_tuples(
        store.read(tables.QUARANTINED_RECORDS), "delivery_id"
    ) == [(3,)]


def test_late_header_upserts_only_affected_rows(spark, landing, store):
    populate_store(store, {DATA_SOURCES: [{}] * 30})
    landing.drop(DELIVERED_RECORDS, [{"delivery_id": 99}] * 2)
    for headers in (
        [{"source_id": n} for n in range(1, 31)],
        [{"delivery_id": 99, "job_status": "failed"}],
    ):
        landing.drop(DELIVERIES, headers)
        run_available_now(
            loading.load_deliveries(
                landing.stream(DELIVERIES), str(landing.path(DELIVERED_RECORDS)), store
            )
        )
    snapshot = store.snapshot()
    for table, row_count in {
        tables.INGESTION_JOBS: 30,
        tables.RAW_BATCHES: 30,
        DQ_METRICS: 30,
        DQ_INCIDENTS: 121,
    }.items():
        latest_part = spark.read.parquet(
            f"{store.root}/{table.name}/{snapshot.parts[table.name][-1].path}"
        )
        assert (latest_part.count(), snapshot.read(table).count()) == (1, row_count)
    assert collect_sorted_tuples(
        snapshot.read(DQ_METRICS).filter("source_id = 1"), "metric_id", "total_records"
    ) == [(1, 2)]


def test_numeric_overflow_does_not_drop_rows_or_fail_streams(spark, tmp_path):
    inputs = {
        DATA_SOURCES: [{"expected_daily_records": 1}],
        DELIVERIES: [{}],
        DQ_METRICS: [{"freshness_lag_minutes": 1_064_000_000}],
        DQ_INCIDENTS: [],
    }
    for table, rows in inputs.items():
        write_table(tmp_path, table, rows)
    make_duplicate_records(spark, 120_001).write.parquet(
        str(tmp_path / "delivered_records.parquet")
    )
    assert collect_sorted_tuples(
        streams.stream_delivery_run(spark, str(tmp_path)), "record_count_delta"
    ) == [(120_000.0,)]
    assert collect_sorted_tuples(
        streams.stream_incidents(spark, str(tmp_path)), "metric_value", "severity"
    ) == [(None, "critical")]
    assert collect_sorted_tuples(
        measures.build_incidents(spark, str(tmp_path)), "metric_value"
    ) == [(1_064_000_000,)]


def test_duplicate_detection_handles_special_characters_in_file_names(landing, store):
    records = make_arrow_table(
        DELIVERED_RECORDS, [{"external_record_id": "k"}] * 3 + [{}]
    )
    pq.write_table(
        records, landing.path(DELIVERED_RECORDS) / "day [1] {a,b} 5%.parquet"
    )
    run_available_now(
        duplicates.flag_duplicate_ids(landing.stream(DELIVERED_RECORDS), store)
    )
    assert collect_sorted_tuples(
        duplicates.compute_duplicate_rates(store.snapshot())
    ) == [(1, 4, 2, 0.5)]


def test_micro_batch_is_retried_after_concurrent_write(landing, store):
    def apply_batch(txn, counts):
        txn.append(duplicates.ARRIVED_RECORDS, counts)
        if not store.exists():
            populate_store(store, {DATA_SOURCES: [{}]})

    for _ in range(2):
        landing.drop(DELIVERED_RECORDS, [{}])
        counts = (
            landing.stream(DELIVERED_RECORDS)
            .groupBy("delivery_id")
            .count()
            .toDF("delivery_id", "total_records")
        )
        run_available_now(
            sinks.write_micro_batches(counts, store, "counts", apply_batch)
        )
    assert collect_sorted_tuples(store.read(duplicates.ARRIVED_RECORDS)) == [
        (1, 1),
        (1, 2),
    ]
    assert store.read(DATA_SOURCES).count() == 1


def test_late_headers_split_then_close_delivery_gap(spark, landing, store, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_LIVE_PARTS", 3)

    def ingest_and_read_gaps(*offsets: int):
        landing.drop(DELIVERIES, [{"batch_date": day(offset)} for offset in offsets])
        sources = make_df(spark, DATA_SOURCES, [{}, {}])
        run_available_now(
            boards.track_delivery_gaps(
                landing.stream(DELIVERIES), sources, DateRange(DAY, 5), store
            )
        )
        return collect_sorted_tuples(boards.read_delivery_gaps(store.snapshot()))

    full_gap = (2, day(0), day(4), 5, True)
    assert ingest_and_read_gaps(2, 9) == [
        (1, day(0), day(1), 2, False),
        (1, day(3), day(4), 2, True),
        full_gap,
    ]
    assert ingest_and_read_gaps(0, 1, 3, 4, 4) == [full_gap]
    assert len(store.snapshot().parts[boards.LIVE_DELIVERY_GAPS.name]) < 3


@pytest.mark.parametrize("files", [1, 8])
def test_replay_emits_each_row_once_across_micro_batches(spark, store, tmp_path, files):
    reader = Folder(spark, str(tmp_path))
    headers = make_df(spark, DELIVERIES, [{}] * 100)
    headers.repartition(files).write.parquet(reader.path(DELIVERIES))
    replayer, batches = StreamReplayer(reader), []
    stream_df = replayer.stream(DELIVERIES, ["delivery_id"])
    replayer.run(
        sinks.write_micro_batches(
            stream_df,
            store,
            "watch",
            lambda _, df: batches.append(collect_sorted_tuples(df)),
        )
    )
    assert len(batches) == replayer.increments
    assert sorted(sum(batches, [])) == collect_sorted_tuples(headers, "delivery_id")


def test_replay_respects_configured_shuffle_partitions(spark, store, awkward_dir):
    replayer = StreamReplayer(Folder(spark, awkward_dir), increments=1)
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": 3}):
        replayer.run(
            records.track_record_metrics(replayer.stream(DELIVERED_RECORDS), store)
        )
    assert len(list(Path(store.root).glob("_streams/*/state/0/[0-9]*"))) == 3


def test_feed_validation_counts_valid_and_invalid_lines_per_batch(spark, data_dir):
    batches = defaultdict(list)
    for line in read_table_rows(data_dir, "feed_lines"):
        batches[line["source_id"], line["batch_date"]].append(
            plain_json.validate_line(line["line_text"])
        )
    expected = []
    for key, lines in sorted(batches.items()):
        times = [record["event_ts"] for record, failures in lines if not failures]
        expected.append(
            (
                *key,
                len(times),
                len(lines) - len(times),
                max(filter(None, times), default=None),
            )
        )
    assert (
        collect_sorted_tuples(streams.stream_feed_validation(spark, data_dir))
        == expected
    )
