"""Tests for root cause ranking. Each delivery has one injected fault, which must rank first."""

from datetime import timedelta

import pytest

from feedcheck.models.root_causes import incident_root_causes
from feedcheck.queries import learning, measures_sql
from feedcheck.tables import (
    DATA_SOURCES,
    DELIVERED_RECORDS,
    DELIVERIES,
    DQ_METRICS,
    INGESTION_JOBS,
)
from tests.builders import RECEIVED_AT, day, make_df
from tests.support import assert_matches_sql, collect_sorted_tuples

OUTAGE = {"job_status": "failed", "error_message": "gateway 7 down"}

# delivery_id: (header, records, breached metric, expected top cause, expected subject)
INJECTED_FAULTS = {
    1: (
        {},
        [{"customer_id": None}] * 8 + [{}] * 12,
        "completeness_rate",
        "missing_field",
        "customer_id",
    ),
    2: (
        {},
        [{"status": "voided", "customer_id": None, "external_record_id": None}] * 5
        + [{}] * 15,
        "completeness_rate",
        "record_segment",
        "status=voided",
    ),
    3: (
        {},
        [{"external_record_id": "pending", "amount": float(n)} for n in range(6)]
        + [{}] * 14,
        "duplicate_rate",
        "stand_in_id",
        "pending",
    ),
    4: (
        {},
        [{"external_record_id": str(n)} for n in range(10)] * 2,
        "duplicate_rate",
        "plain_copies",
        None,
    ),
    5: (
        {},
        [{"external_record_id": str(n)} for n in range(20)] * 2,
        "record_count_delta",
        "repeated_records",
        None,
    ),
    6: (
        {"received_at": RECEIVED_AT + timedelta(hours=9)},
        [{}] * 20,
        "freshness_lag_minutes",
        "late_receipt",
        None,
    ),
    7: (
        {},
        [{"event_ts": RECEIVED_AT - timedelta(days=3)}] * 20,
        "freshness_lag_minutes",
        "stale_events",
        None,
    ),
    8: ({}, [{"event_ts": None}] * 20, "freshness_lag_minutes", "no_event_times", None),
    9: (
        {"schema_hash": "v2"},
        [{"payload": '{"promo":1}'}] * 20,
        "schema_drift_flag",
        "new_payload_key",
        "promo",
    ),
    10: (OUTAGE, [{}] * 20, "failed_jobs_count", "shared_outage", "gateway 7 down"),
    11: (OUTAGE, [{}] * 2, "record_count_delta", "failed_job", "gateway # down"),
    12: ({}, [], "null_rate", "empty_delivery", None),
    13: (
        {},
        [{}] * 41,
        "record_count_delta",
        "outdated_expectation",
        "usually 40 records",
    ),
    14: ({}, [{}] * 41, "record_count_delta", "unexplained", None),
    15: ({}, [{}] * 41, "record_count_delta", "recurring_defect", None),
}

# Source 13 usually sends 40 records. Source 15 breached its record count threshold once, 30 batches ago.
HISTORY = [
    {"source_id": 13, "batch_date": day(-days_ago), "total_records": 40}
    for days_ago in (1, 2)
]
HISTORY += [
    {
        "source_id": 15,
        "batch_date": day(-days_ago),
        "total_records": 20,
        "record_count_delta": days_ago // 30,
    }
    for days_ago in range(1, 31)
]


def compute_root_causes(spark, cases: dict):
    headers = [{"source_id": n, **case[0]} for n, case in cases.items()]
    records = [
        {"delivery_id": n, **row} for n, case in cases.items() for row in case[1]
    ]
    return incident_root_causes(
        make_df(spark, DELIVERIES, headers),
        make_df(spark, DELIVERED_RECORDS, records),
        make_df(spark, DATA_SOURCES, [{"expected_daily_records": 20}] * len(cases)),
        make_df(spark, DQ_METRICS, HISTORY),
        make_df(
            spark,
            INGESTION_JOBS,
            [
                {
                    "source_id": 99,
                    "status": "failed",
                    "error_message": OUTAGE["error_message"],
                }
            ],
        ),
    )


@pytest.fixture(scope="module")
def likeliest(spark) -> dict:
    top_causes = compute_root_causes(spark, INJECTED_FAULTS).filter("cause_rank = 1")
    return {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            top_causes, "delivery_id", "metric_name", "cause", "subject"
        )
    }


def test_all_candidate_causes_are_ranked_regardless_of_score(spark):
    records = [
        {column: None, "status": column}
        for column in ("external_record_id", "customer_id", "amount")
    ] + [{}]
    causes = compute_root_causes(spark, {1: ({}, records)}).filter(
        "metric_name = 'null_rate'"
    )
    columns = ["amount", "customer_id", "external_record_id"]
    segments = [f"status={column}" for column in columns]
    assert collect_sorted_tuples(causes, "cause_rank", "subject") == list(
        enumerate([*columns, *segments], 1)
    )


@pytest.mark.parametrize(
    "delivery_id", INJECTED_FAULTS, ids=[case[3] for case in INJECTED_FAULTS.values()]
)
def test_injected_fault_ranks_first(likeliest, delivery_id):
    _, _, metric, cause, subject = INJECTED_FAULTS[delivery_id]
    assert likeliest[delivery_id, metric] == (cause, subject)


def test_every_new_breach_has_top_ranked_cause(spark, data_dir):
    causes = learning.incident_root_causes(spark, data_dir).filter(
        "cause_rank = 1 and score between 0 and 1"
    )
    breaches_sql = measures_sql.incidents_sql(f"({measures_sql.ACCEPTED_METRICS_SQL})")
    columns = ["source_id", "batch_date", "metric_name", "severity"]
    assert_matches_sql(
        causes.select(*columns),
        data_dir,
        f"select {', '.join(columns)} from ({breaches_sql})",
    )
