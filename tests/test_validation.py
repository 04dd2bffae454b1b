"""Tests for record contract validation and payload profiling. All malformed JSON here is synthetic."""

import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from feedcheck.operators import payloads, validation
from feedcheck.queries import checks
from feedcheck.tables import (
    DELIVERED_RECORDS,
    DELIVERIES,
    FEED_LINES,
    RECORD_TYPES,
    SchemaError,
)
from tests import plain_json
from tests.awkward import PAYLOADS, generate_edge_case_line
from tests.builders import DAY, make_df
from tests.support import collect_rows, read_table_rows, collect_sorted_tuples

VALID_LINE = '{"external_record_id":"a","event_ts":null,"customer_id":7,"amount":"1.5","status":"x","payload":{}}'


def corrupt_text(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 2)):
        position = rng.randint(0, len(text))
        insertion = rng.choice(["", *'"\\{}[],:.-+e01 \t\n', '"x":', ',{"end":""}]}'])
        text = text[:position] + insertion + text[position + rng.randint(0, 2) :]
    return text


def assert_validation_matches_python(
    lines: dict[int, str], records_df, failures_df
) -> None:
    expected = {
        line_id: plain_json.validate_line(text) for line_id, text in lines.items()
    }
    actual_records = {
        row["line_id"]: {
            **{name: row[name] for name in RECORD_TYPES},
            "payload": plain_json.load(row["payload"]),
        }
        for row in collect_rows(records_df)
    }
    actual_failures = defaultdict(list)
    for row in collect_rows(failures_df):
        actual_failures[row["line_id"]].append((row["check_name"], row["column_name"]))
    for line_id, (expected_record, expected_failures) in expected.items():
        assert sorted(actual_failures[line_id]) == sorted(expected_failures), lines[
            line_id
        ]
        assert actual_records.get(line_id) == (
            None if expected_failures else expected_record
        ), lines[line_id]
    assert 0 < len(actual_records) < len(lines)


def profile_keys(records: list[dict]) -> list[tuple]:
    dates_by_key = defaultdict(list)
    for record in records:
        for key, value in (plain_json.load_object(record["payload"]) or {}).items():
            dates_by_key[record["source_id"], key, plain_json.type_name(value)].append(
                record["batch_date"]
            )
    return sorted(
        (*key, len(dates), min(dates), max(dates))
        for key, dates in dates_by_key.items()
    )


def find_unexpected_keys(payload: str | None) -> set[str]:
    return set(plain_json.load_object(payload) or {}) - set(payloads.EXPECTED_PAYLOAD)


def test_line_conversion_and_rejection_match_python_reference(spark, data_dir):
    lines = {
        row["line_id"]: row["line_text"]
        for row in read_table_rows(data_dir, "feed_lines")
    }
    assert_validation_matches_python(
        lines,
        checks.conform_records(spark, data_dir),
        checks.validation_failures(spark, data_dir),
    )


def test_fuzzed_line_validation_matches_python_reference(spark):
    rng = random.Random(5)
    texts = {
        line_id: corrupt_text(generate_edge_case_line(rng), rng)
        for line_id in range(8000)
    }
    lines_df = make_df(
        spark,
        FEED_LINES,
        [{"line_id": line_id, "line_text": text} for line_id, text in texts.items()],
    )
    assert_validation_matches_python(
        texts,
        validation.conform_records(lines_df),
        validation.validation_failures(lines_df),
    )


@pytest.mark.parametrize(
    "tail",
    [" x", "{}", ",{}", ",null", "]", "]}", ',{"end":""}]}', ',{"end":""}],"x":[1'],
)
def test_rejects_trailing_content_after_json_object(spark, tail):
    lines_df = make_df(
        spark,
        FEED_LINES,
        [{"line_text": f" {VALID_LINE}\r"}, {"line_text": VALID_LINE + tail}],
    )
    assert collect_sorted_tuples(
        validation.validation_failures(lines_df), "line_id", "check_name"
    ) == [(2, "not_an_object")]


def test_all_failures_are_raised_as_one_error(spark):
    invalid_line = VALID_LINE.replace('"amount"', '"Amount"')
    lines_df = make_df(
        spark,
        FEED_LINES,
        [{"line_text": text} for text in (VALID_LINE, invalid_line, invalid_line, "")],
    )
    with pytest.raises(validation.ValidationError) as exc_info:
        validation.raise_on_failures(validation.validation_failures(lines_df))
    assert str(exc_info.value) == (
        "5 validation failures: 2 x extra_column, 2 x missing_column in amount, 1 x not_an_object"
    )
    assert exc_info.value.failures.count() == 5
    validation.raise_on_failures(
        validation.validation_failures(lines_df.filter("line_id = 1"))
    )


def test_error_reports_every_failure_type_despite_many_extra_keys(spark):
    record = json.loads(VALID_LINE)
    texts = [json.dumps(record | {f"extra{i}": 1 for i in range(60)})] * 2
    texts.append(json.dumps(record | {"payload": None}))
    failures_df = validation.validation_failures(
        make_df(spark, FEED_LINES, [{"line_text": text} for text in texts])
    )
    with pytest.raises(
        validation.ValidationError,
        match="120 x extra_column, 1 x null_value in payload",
    ):
        validation.raise_on_failures(failures_df)


def test_query_raises_when_raise_error_is_set(spark, awkward_dir):
    with pytest.raises(validation.ValidationError, match="bad_type in event_ts"):
        checks.validation_failures(spark, awkward_dir, raise_error=True)


def test_check_frame_coerces_types_and_reports_all_failures(spark):
    rows = [
        (1, 7, "2025-06-01 10:00:00Z", "c", "1.5", "ok", {"k": "v"}),
        (2, None, "soon", None, "n/a", None, None),
    ]
    schema = "row int, external_record_id int, event_ts string, customer_id string, amount string, status string"
    records_df = spark.createDataFrame(rows, f"{schema}, payload map<string,string>")
    valid_row, invalid_row = collect_rows(
        validation.check_frame(records_df, "row").orderBy("row")
    )
    assert (
        valid_row["external_record_id"],
        valid_row["amount"],
        valid_row["payload"],
    ) == ("7", 1.5, '{"k":"v"}')
    assert valid_row["event_ts"].hour == 10 and valid_row["failures"] == []
    assert [tuple(failure.values()) for failure in invalid_row["failures"]] == [
        ("bad_type", "event_ts", "soon"),
        ("bad_type", "amount", "n/a"),
        ("null_value", "payload", "null"),
    ]
    with pytest.raises(
        SchemaError, match=r"missing columns \['status'\] and extra columns \['note'\]"
    ):
        validation.check_frame(
            records_df.drop("status").withColumn("note", lit(1)), "row"
        )


def test_payload_key_profile_matches_python_reference(spark, data_dir):
    expected = profile_keys(read_table_rows(data_dir, "delivered_records"))
    assert (
        collect_sorted_tuples(checks.payload_key_profile(spark, data_dir)) == expected
    )


def test_schema_signature_matches_python_reference(spark, data_dir):
    keys_by_delivery = defaultdict(set)
    drift_counts = Counter()
    for record in read_table_rows(data_dir, "delivered_records"):
        unexpected_keys = find_unexpected_keys(record["payload"])
        keys_by_delivery[record["delivery_id"]] |= unexpected_keys
        drift_counts[record["delivery_id"]] += bool(unexpected_keys)
    expected = sorted(
        (
            (delivery_id := header["delivery_id"]),
            header["source_id"],
            header["batch_date"],
            "|".join(
                [header["expected_schema_hash"], *sorted(keys_by_delivery[delivery_id])]
            ),
            drift_counts[delivery_id],
            drift_counts[delivery_id] > 0,
            header["schema_hash"] != header["expected_schema_hash"],
        )
        for header in read_table_rows(data_dir, "deliveries")
    )
    assert collect_sorted_tuples(checks.schema_signature(spark, data_dir)) == expected


def test_pre_parse_fast_paths_preserve_results_for_malformed_payloads(spark):
    rng = random.Random(6)
    short_payloads = [payload for payload in PAYLOADS if len(payload) < 200]
    texts = [corrupt_text(rng.choice(short_payloads), rng) for _ in range(12_000)]
    rows = [
        {"delivery_id": n, "source_id": n, "batch_date": DAY, "payload": text}
        for n, text in enumerate(texts)
    ]
    records_df = make_df(spark, DELIVERED_RECORDS, rows)
    assert collect_sorted_tuples(
        payloads.payload_key_profile(records_df)
    ) == profile_keys(rows)
    actual = {
        row["delivery_id"]: set(row["keys"])
        for row in collect_rows(payloads.unexpected_key_sets(records_df))
    }
    assert actual == {
        row["delivery_id"]: keys
        for row in rows
        if (keys := find_unexpected_keys(row["payload"]))
    }


@pytest.mark.parametrize(
    ("expected", "signature"),
    [({"a.b": 0}, "v1|axb|domain"), ({}, "v1|a.b|axb|domain")],
)
def test_expected_payload_keys_are_configurable(spark, expected, signature):
    records_df = make_df(
        spark,
        DELIVERED_RECORDS,
        [{"payload": f'{{"{key}":1}}'} for key in ("a.b", "axb", "domain")],
    )
    signature_df = payloads.schema_signature(
        make_df(spark, DELIVERIES, [{}]), records_df, expected
    )
    assert collect_sorted_tuples(signature_df, "derived_signature") == [(signature,)]
