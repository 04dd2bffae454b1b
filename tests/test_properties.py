"""Property-based tests for batch metrics and upserts, using inputs generated by Hypothesis."""

import math
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from feedcheck.operators.merge import upsert
from feedcheck.operators.metrics import RECORD_COLUMNS, quality_metrics
from feedcheck.tables import DATA_SOURCES, DELIVERED_RECORDS, DELIVERIES, INGESTION_JOBS
from tests.builders import RECEIVED_AT, make_df
from tests.support import collect_sorted_tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)

texts = st.sampled_from([None, "", "a", "A", "b"])
records = st.fixed_dictionaries(
    {
        "external_record_id": texts,
        "event_ts": st.none()
        | st.timedeltas(timedelta(days=-90), timedelta(days=1)).map(
            RECEIVED_AT.__add__
        ),
        "customer_id": texts,
        "amount": st.none() | st.floats(),
        "status": texts,
    }
)
errors_by_source = st.dictionaries(st.integers(1, 6), texts)


def metrics_in_python(batch: list[dict]) -> tuple:
    if not batch:
        return 0.0, 1.0, 0.0, 99999.0

    def compute_missing_rate(columns: tuple[str, ...]) -> float:
        values = [record[column] for record in batch for column in columns]
        return sum(
            value is None or (isinstance(value, float) and math.isnan(value))
            for value in values
        ) / len(values)

    ids = [
        record["external_record_id"]
        for record in batch
        if record["external_record_id"] is not None
    ]
    lag_minutes = [
        (RECEIVED_AT - record["event_ts"]).total_seconds() / 60
        for record in batch
        if record["event_ts"]
    ]
    return (
        round(1 - compute_missing_rate(RECORD_COLUMNS.critical), 4),
        round(compute_missing_rate(RECORD_COLUMNS.measured), 4),
        round((len(ids) - len(set(ids))) / len(batch), 4),
        round(max(min(lag_minutes, default=99999), 0), 2),
    )


@few_examples
@given(
    batches=st.lists(st.lists(records, max_size=12), min_size=10, max_size=20),
    partitions=st.integers(1, 7),
)
def test_metrics_match_python_reference_for_any_partitioning(
    spark, batches, partitions
):
    rows = [
        {"delivery_id": delivery_id, **record}
        for delivery_id, batch in enumerate(batches, 1)
        for record in batch
    ]
    metrics_df = quality_metrics(
        make_df(spark, DELIVERIES, [{}] * len(batches)),
        make_df(spark, DELIVERED_RECORDS, rows).repartition(partitions),
        make_df(spark, DATA_SOURCES, [{}]),
    )
    columns = (
        "delivery_id",
        "completeness_rate",
        "null_rate",
        "duplicate_rate",
        "freshness_lag_minutes",
    )
    actual = collect_sorted_tuples(metrics_df, *columns)
    assert actual == [
        (delivery_id, *metrics_in_python(batch))
        for delivery_id, batch in enumerate(batches, 1)
    ]
    assert all(0 <= rate <= 1 for row in actual for rate in row[1:4])


@few_examples
@given(stored=errors_by_source, incoming=errors_by_source)
def test_upsert_matches_dict_update_preserves_ids_and_is_idempotent(
    spark, stored, incoming
):
    def make_jobs_df(errors: dict, id_offset: int):
        rows = [
            {"job_id": id_offset + key, "source_id": key, "error_message": error}
            for key, error in errors.items()
        ]
        return make_df(spark, INGESTION_JOBS, rows)

    first_upsert_df = upsert(
        INGESTION_JOBS, make_jobs_df(stored, 100), make_jobs_df(incoming, 200)
    )
    second_upsert_df = upsert(
        INGESTION_JOBS, first_upsert_df, make_jobs_df(incoming, 300)
    )
    expected = [
        (key, key + (100 if key in stored else 200), error)
        for key, error in (stored | incoming).items()
    ]
    for merged_df in (first_upsert_df, second_upsert_df):
        assert collect_sorted_tuples(
            merged_df, "source_id", "job_id", "error_message"
        ) == sorted(expected)
