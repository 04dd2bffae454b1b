"""End-to-end CLI tests for the store lifecycle."""

import json

import pytest

from feedcheck import cli
from feedcheck.tables import (
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_INCIDENTS,
    DQ_METRICS,
    SOURCE_UPDATES,
)
from tests.builders import day, make_df
from tests.support import collect_sorted_tuples


@pytest.fixture
def command(spark, store, capsys):
    def run(name: str, *arguments, status: int = 0) -> str:
        assert (
            cli.main([name, "--store", store.root, *map(str, arguments)], spark)
            == status
        )
        captured = capsys.readouterr()
        return captured.err if status == cli.EXIT_USAGE_ERROR else captured.out

    return run


@pytest.fixture
def waiting(spark, tmp_path, command) -> list:
    for table, rows in {
        SOURCE_UPDATES: [{"source_name": "orders"}],
        DELIVERIES: [
            {"job_status": "failed"},
            {"batch_date": day(1)},
            {"batch_date": day(2)},
        ],
        DELIVERED_RECORDS: [
            {},
            {},
            {"delivery_id": 2},
            {"delivery_id": 2},
            {"delivery_id": 3, "payload": None},
        ],
    }.items():
        make_df(spark, table, rows).write.parquet(
            str(tmp_path / f"{table.name}.parquet")
        )
    assert json.loads(command("sources", "--input", tmp_path)) == {"inserted": 1}
    return ["--input", tmp_path]


def test_strict_backfill_exits_and_reports_rejected_delivery(command, waiting):
    options = ["--start-date", "2025-06-01", "--strict"]
    result = json.loads(
        command("backfill", *waiting, *options, status=cli.EXIT_INPUT_REJECTED)
    )
    assert result["jobs"] == 2 and result["refused"]["reasons"] == [
        {"reason": "null_payload", "records": 1}
    ]


def test_watch_processes_backlog_and_exits(store, command, waiting):
    command("watch", *waiting)
    assert collect_sorted_tuples(store.read(DQ_METRICS), "batch_date") == [
        (day(0),),
        (day(1),),
    ]


def test_job_dry_runs_do_not_modify_store(spark, store, command, waiting, tmp_path):
    command("nightly", *waiting, "--date", "2025-06-01", "--enforce-constraints")
    command("watch", *waiting)
    version = store.snapshot().version
    for name, expected_count in {
        "repair_missing_metrics": 0,
        "resolve_recovered_incidents": 0,
        "expire_raw_records": 1,
        "stream_incidents": 1,
    }.items():
        command("query", name, "--today", "2025-06-09", "--save", tmp_path / name)
        assert spark.read.parquet(str(tmp_path / name)).count() == expected_count
    assert store.snapshot().version == version


def test_invalid_arguments_report_usage_error_without_writing(
    store, command, waiting, tmp_path
):
    (tmp_path / "limits.yml").write_text("global: {}")
    assert "missing" in command(
        "backfill",
        *waiting,
        "--thresholds",
        tmp_path / "limits.yml",
        status=cli.EXIT_USAGE_ERROR,
    )
    assert "days must be" in command(
        "backfill", *waiting, "--days", 0, status=cli.EXIT_USAGE_ERROR
    )
    assert "PATH_NOT_FOUND" in command(
        "nightly", "--input", tmp_path / "nowhere", status=cli.EXIT_USAGE_ERROR
    )
    assert store.snapshot().version == 1


def test_missing_store_is_not_created(store, command):
    assert "is not a store" in command("repair", status=cli.EXIT_USAGE_ERROR)
    assert not store.exists()


def test_ingest_reports_rejected_batches(command, tmp_path):
    (tmp_path / "feed").mkdir()
    (tmp_path / "feed" / "lines.txt").write_text("1\t1\t2025-06-01\t[]\n")
    result = command(
        "ingest",
        "--input",
        tmp_path / "feed",
        "--layout",
        "collected",
        status=cli.EXIT_INPUT_REJECTED,
    )
    assert json.loads(result) == {"accepted": 0, "refused": 1}
