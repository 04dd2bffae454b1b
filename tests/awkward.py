"""Small, seeded edge-case tables with frequent ties, boundary values, nulls and orphaned foreign keys.

All data, including the malformed JSON, is synthetic.
"""

import json
import math
import random
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedcheck import tables
from feedcheck.thresholds import DEFAULT_LEVELS
from tests.builders import day, write_table

NAMES = [
    "alpha",
    "Alpha",
    "alpha ",
    "o'brien %s",
    "émile",
    "Zed",
    "\U0001f600",
    "\uff21",
    "a|b",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "\t",
    "a",
    "A",
    "a ",
    "\u00e9",
    "e\u0301",
    "guest",
    "x" * 400,
    *"bcdefghijk",
]
AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    1.005,
    2.675,
    -0.005,
    0.004,
    12.5,
    12.5,
    700.0,
    9_999_999_999.994,
]
BAD_AMOUNTS = [math.inf, -math.inf, 9_999_999_999.995, -4.2e13]
ERRORS = [
    None,
    "",
    "gw-7 was reset",
    "gw-8 was reset",
    "disk  full\nat line 3",
    "\nlate",
    "x\t9 \u0663 1",
    "Timeout",
]

PAYLOADS = [
    '{"source_type":"rest","domain":"fleet","row_number":1}',
    '{"source_type": "rest", "domain": null, "row_number": "7"}',
    '{"domain":"a","domain":2,"Domain":[{"deep":1}],"r\\u00e9gion":null,"région":true}',
    ' { "fee.rate" : -1.50e3 , "" : {} , "a|b" : "\\"x\\": 1" , "z" : false } ',
    '{"\U0001f600":1,"\uff21":2,"7":"8:",":":":"}',
    '{"note":"' + "long \\n" * 3000 + '","after":1}',
    "{}",
    '{"extra":1} trailing',
    '{"extra":1}{"more":2}',
    '{"extra":NaN}',
    '{"extra":01}',
    '{"extra":1.5.2}',
    '{"extra":1,}',
    '{"extra":"raw\ttab"}',
    '{"extra":"\\q"}',
    "{'extra':1}",
    '{"extra":"cut',
    '[{"extra":1}]',
    '"text"',
    "null",
    "",
]

LINE_VALUES = {
    "external_record_id": [
        '"a"',
        '""',
        '"{}"',
        '":x:"',
        "1.50",
        "-0",
        "1E+2",
        "true",
        "null",
        "[1]",
        '{"a":1}',
    ],
    "event_ts": [
        '"2025-07-01T10:00:00Z"',
        '"2025-07-01 23:59:59.123456"',
        '"2024-02-29T00:00:00.5-08:00"',
        '"1970-01-01T00:00:00+05:30"',
        "null",
        '"2025-02-29T00:00:00Z"',
        '"2025-07-01T24:00:00Z"',
        '"2025-07-01T10:00:00.1234567Z"',
        '"2025-07-01T10:00:00Z\\n"',
        '"2025-07-01"',
        '""',
        "1751364000",
    ],
    "customer_id": [
        '"c"',
        '"\\u00e9\\"\\\\"',
        "12345678901234567890123",
        "false",
        "null",
        "[]",
    ],
    "amount": [
        "1.5",
        '"-2e3"',
        "7",
        '"NaN"',
        "null",
        '"nan"',
        '"01"',
        '" 1"',
        '"1d"',
        '"1:"',
        '""',
        "true",
        "NaN",
    ],
    "status": ['"ok"', '"null"', '"NaN"', "0.10", "null", "{}"],
    "payload": [
        '{"a":":b", "1:":1.10,"c":null}',
        '{":a":"2:"}',
        '{"a":{"b":[1.10,1e400,"x: 1,"]}}',
        '"te\\"xt\\n"',
        "0.1234567890123456789",
        "{}",
        "[]",
        "false",
        "null",
    ],
}

METRIC_VALUES = {
    "completeness_rate": [1, 1, 1, 1, 0.9731, 0.95, 0.9499, 0.85, 0.8499, 0.0625],
    "freshness_lag_minutes": [
        0,
        60.25,
        100,
        100,
        180,
        180.01,
        720,
        720.01,
        99999,
        29_000_000.5,
    ],
    "duplicate_rate": [0, 0, 0, 0.0015, 0.02, 0.0201, 0.1, 0.1001],
    "null_rate": [0, 0, 0, 0.0025, 0.03, 0.0301, 0.15, 1],
    "record_count_delta": [0, 0, 0.0005, -0.35, 0.35, -0.3501, 0.7, -0.7001, 1234.5678],
    "schema_drift_flag": [False] * 4 + [True],
    "failed_jobs_count": [0] * 8 + [1, 2],
}


def generate_edge_case_line(rng: random.Random) -> str:
    colon = rng.choice([":", ": ", " : "])
    members = [
        f"{json.dumps(key)}{colon}{rng.choice(values[: rng.choice([2, 4, 99])])}"
        for key, values in LINE_VALUES.items()
        if rng.random() > 0.02
    ]
    if rng.random() < 0.2:
        members += rng.choices(
            ['"Amount":1', '"note":null', '"amount":"x"', '"payload":null', '"":[]'],
            k=2,
        )
    if rng.random() < 0.3:
        rng.shuffle(members)
    return rng.choice(PAYLOADS) if rng.random() < 0.1 else "{" + ",".join(members) + "}"


def write_edge_case_tables(output_dir: Path, seed: int = 11) -> str:
    rng = random.Random(seed)
    rows_by_table = {
        **_generate_registry_tables(rng),
        **_generate_pending_deliveries(rng),
        **_generate_history_tables(rng),
    }
    rows_by_table[tables.THRESHOLD_PROFILES] = _generate_threshold_profiles(rng)
    rows_by_table[tables.FEED_LINES] = [
        {
            "source_id": i // 3,
            "batch_date": day(30 + i % 2),
            "line_text": generate_edge_case_line(rng),
        }
        for i in range(900)
    ]
    for table, rows in rows_by_table.items():
        rng.shuffle(rows)
        write_table(output_dir, table, rows)
    lineitem_values = {
        "l_orderkey": [1, 2, 3, 4],
        "l_linenumber": [1, 2, None],
        "l_partkey": [7, None],
        "l_extendedprice": AMOUNTS,
        "l_linestatus": TEXTS,
        "l_shipdate": [None, datetime(1995, 1, 31, 23, 30), datetime(1995, 2, 1)],
    }
    columns = {
        name: rng.choices(values, k=90) for name, values in lineitem_values.items()
    }
    pq.write_table(pa.table(columns), output_dir / "lineitem.parquet")
    return str(output_dir)


def _make_timestamp(batch_date: date, hours: float) -> datetime:
    return datetime.combine(batch_date, time(), UTC) + timedelta(hours=hours)


def _generate_registry_tables(rng: random.Random) -> dict:
    sources = [
        {
            "source_id": source_id,
            "source_name": name,
            "domain": rng.choice(["fleet", "Fleet", "all"]),
            "owner_team": rng.choice(["north", "north ", "all"]),
            "expected_daily_records": rng.choice([1, 8, 32, 160]),
            "is_active": source_id != 3,
        }
        for source_id, name in enumerate(NAMES, 1)
    ]
    updates = [
        {
            "source_name": rng.choice([*NAMES[:4], "new", "New", "", None]),
            "domain": rng.choice(["claims"] * 5 + [None]),
            "expected_daily_records": rng.choice([5, 6, 7, 8, 0, -1, None]),
        }
        for _ in range(30)
    ]
    return {tables.DATA_SOURCES: sources, tables.SOURCE_UPDATES: updates}


def _generate_record(rng: random.Random, batch_date: date) -> dict:
    event_times = [
        _make_timestamp(batch_date, hours)
        for hours in (-500, 0, 18.2500001, 23.999999, 27.5, 28, 40)
    ]
    return {
        "external_record_id": rng.choice(TEXTS),
        "event_ts": rng.choice(
            [None, datetime(1969, 12, 31, 23, 59, 59, 5, UTC), *event_times]
        ),
        "customer_id": rng.choice(TEXTS),
        "status": rng.choice(TEXTS[:9]),
    }


def _generate_pending_deliveries(rng: random.Random) -> dict:
    deliveries, records = [], []
    for delivery_id in rng.sample(range(-5, 400), 150):
        batch_key = {
            "source_id": rng.choice([1, 1, 2, 3, 4, 5, 77]),
            "batch_date": day(rng.randint(-2, 7)),
        }
        batch_key["batch_date"] += timedelta(days=rng.choice([0, 0, 0, 23]))
        header = {
            "received_at": _make_timestamp(
                batch_key["batch_date"], rng.choice([30, 31, 31, 45])
            ),
            "schema_hash": rng.choice(["v1"] * 4 + ["v1 "]),
            "job_status": rng.choice(["success"] * 4 + ["failed", "failed", "FAILED"]),
            "error_message": rng.choice(ERRORS),
        }
        if rng.random() < 0.95:
            deliveries.append({"delivery_id": delivery_id, **batch_key, **header})
        allow_invalid = batch_key["batch_date"] != day(0) and rng.random() < 0.15
        for _ in range(rng.choice([0, 1, 2, 3, 8, 32])):
            record = {
                "delivery_id": delivery_id,
                **(
                    batch_key
                    if rng.random() < 0.95
                    else {"source_id": 6, "batch_date": day(-9)}
                ),
                **_generate_record(rng, batch_key["batch_date"]),
                "amount": rng.choice(AMOUNTS + BAD_AMOUNTS * allow_invalid),
                "payload": rng.choice(
                    PAYLOADS[:2] * 20 + PAYLOADS + [None] * 9 * allow_invalid
                ),
            }
            records += [record] * rng.choice([1, 1, 1, 1, 1, 3])
    return {tables.DELIVERIES: deliveries, tables.DELIVERED_RECORDS: records}


def _generate_history_tables(rng: random.Random) -> dict:
    jobs = []
    headers = []
    records = []
    metrics = []
    incidents = []
    day_ranges = {
        1: (-70, 5),
        2: (-70, 3),
        3: (-40, 3),
        4: (-70, -60),
        5: (-10, 3),
        7: (-26, -20),
        77: (-30, 3),
    }
    batches = [
        (source, day(offset))
        for source, day_range in day_ranges.items()
        for offset in range(*day_range)
    ]
    for job_id, (source_id, batch_date) in enumerate(batches, 1):
        batch_key = {"source_id": source_id, "batch_date": batch_date}
        batch_size = (
            rng.choice([0, 2, 3, 3, 3, 4])
            + 9 * (batch_date < day(-35))
            + 300 * (rng.random() < 0.02)
        )
        if rng.random() < 0.9:
            outcome = {
                "status": rng.choice(["success", "failed", "FAILED"]),
                "error_message": rng.choice(ERRORS),
            }
            jobs.append(
                {
                    "job_id": job_id,
                    **batch_key,
                    **outcome,
                    "inserted_records": batch_size,
                }
            )
        for copy_index in range(rng.choice([0, 1, 1, 1, 1, 1, 1, 2])):
            batch_id = 2 * job_id + copy_index
            row_count = rng.choice([batch_size] * 9 + [-1])
            headers.append(
                {
                    "batch_id": batch_id,
                    "job_id": job_id,
                    **batch_key,
                    "row_count": row_count,
                }
            )
            if batch_date >= day(-3):
                foreign_keys = {
                    "batch_id": rng.choice([batch_id] * 9 + [5000]),
                    "source_id": source_id,
                }
                for _ in range(batch_size):
                    records.append(
                        {
                            **foreign_keys,
                            **_generate_record(rng, batch_date),
                            "amount": rng.choice([None, 1]),
                        }
                    )
        if rng.random() < 0.8:
            values = {
                name: rng.choice(choices) for name, choices in METRIC_VALUES.items()
            }
            metrics.append({**batch_key, **values, "total_records": batch_size})
        incidents += _generate_incidents(
            rng, {**batch_key, "source_id": 8} if source_id == 7 else batch_key
        )
    return {
        tables.INGESTION_JOBS: jobs,
        tables.RAW_BATCHES: headers,
        tables.RAW_RECORDS: records,
        tables.DQ_METRICS: metrics,
        tables.DQ_INCIDENTS: incidents,
    }


def _generate_incidents(rng: random.Random, batch_key: dict) -> list[dict]:
    opened_at = _make_timestamp(batch_key["batch_date"], rng.choice([31, 47.5]))
    return [
        {
            **batch_key,
            "metric_name": metric,
            "metric_value": rng.choice([None, -0.0001, 99_999_999.9999]),
            "severity": rng.choice(
                ["warning", "major"] + ["critical"] * (batch_key["source_id"] != 5)
            ),
            "status": rng.choice(
                ["open", "acknowledged", "resolved", "resolved", "Open", "muted"]
            ),
            "details": rng.choice(["", " two\nlines ", "\U0001f600" * 20_000]),
            "opened_at": opened_at,
            "resolved_at": rng.choice(
                [None, opened_at, opened_at + timedelta(hours=rng.uniform(-30, 200))]
            ),
        }
        for metric in (*tables.METRICS, "Null_rate")
        if rng.random() < 0.25
    ]


def _generate_threshold_profiles(rng: random.Random) -> list[dict]:
    rows = [
        {
            "profile_name": "unrelated",
            "level_name": "info",
            "threshold_key": "x",
            "limit_value": 1.0,
        }
    ]
    edge_case_limits = [None, math.nan, math.inf, -0.1, 0.0, 0.0, 0.5, 1.0, 1.0, 1.5]
    for i in range(30):
        rows += [
            {
                "profile_name": f"profile {i}",
                "level_name": level,
                "threshold_key": key if rng.random() > 0.01 else key.upper(),
                "limit_value": (
                    float(limit) if rng.random() > 0.1 else rng.choice(edge_case_limits)
                ),
            }
            for level, default_limits in DEFAULT_LEVELS.items()
            for key, limit in default_limits.items()
        ]
    return rows
