"""Test models against brute-force references where results are exact, and on held-out batches otherwise."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, rand, when

from feedcheck.functions.kernels import binary_segmentation, sigma_clip
from feedcheck.models import clusters, risks, volumes
from feedcheck.queries import learning
from feedcheck.queries.defaults import TRAINING_CUTOFF
from feedcheck.queries.inputs import read
from feedcheck.tables import DQ_METRICS
from tests.builders import day, make_df
from tests.support import assert_same_rows, read_table_rows, collect_sorted_tuples


def read_history_by_source(
    data_dir: str, predicate=lambda row: True
) -> dict[int, list[dict]]:
    by_source = defaultdict(list)
    for row in sorted(
        filter(predicate, read_table_rows(data_dir, "dq_metrics")),
        key=lambda row: row["batch_date"],
    ):
        by_source[row["source_id"]].append(row)
    return by_source


def succeeded(row: dict) -> bool:
    return row["failed_jobs_count"] == 0


def squared_error(values: list[int]) -> Fraction:
    mean = Fraction(sum(values), len(values))
    return sum((value - mean) ** 2 for value in values)


def trim_outliers(values: list[int]) -> tuple[list[int], int]:
    mean = Fraction(sum(values), len(values))
    variance = squared_error(values) / len(values)
    inliers = [value for value in values if (value - mean) ** 2 <= 9 * variance]
    if inliers == values:
        return inliers, 0
    inliers, passes = trim_outliers(inliers)
    return inliers, passes + 1


def split_segments(values: list[int], start: int = 0) -> list[tuple[int, int]]:
    splits = [
        (squared_error(values[:split]) + squared_error(values[split:]), split)
        for split in range(7, len(values) - 6)
    ]
    if not splits or min(splits)[0] >= Fraction(3, 4) * squared_error(values):
        return [(start, start + len(values))]
    _, split = min(splits)
    return split_segments(values[:split], start) + split_segments(
        values[split:], start + split
    )


def area_under_curve(scores: list[float], labels: list[bool]) -> float:
    negatives = sorted(score for score, label in zip(scores, labels) if not label)
    positives = [score for score, label in zip(scores, labels) if label]
    doubled_ranks = [
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ]
    return statistics.mean(doubled_ranks) / 2 / len(negatives)


def test_sigma_clip_keeps_value_at_exactly_three_sigma():
    assert sigma_clip([(10**15, 9), (10**15 + 1, 1)], 3) == (10, 10**16 + 1, 0)
    assert sigma_clip([(10**15, 10), (10**15 + 1, 1)], 3) == (10, 10**16, 1)


def test_kernels_match_brute_force_on_series_with_ties():
    rng = random.Random(2)
    for _ in range(300):
        levels = [rng.choice([0, 1, 2, 40]) for _ in range(rng.randint(1, 5))]
        values = [
            level + (rng.random() < 0.1)
            for level in levels
            for _ in range(rng.choice([1, 6, 7, 7, 14]))
        ]
        segments = binary_segmentation(
            [(1, value, value * value) for value in values], 7
        )
        assert sorted(
            (first, last + 1) for first, last, _, _ in segments
        ) == split_segments(values)
        inliers, passes = trim_outliers(values)
        assert sigma_clip(Counter(values).items(), 3) == (
            len(inliers),
            sum(inliers),
            passes,
        )


def test_recalibrate_expected_volume(spark, data_dir):
    registered_volumes = {
        row["source_id"]: row["expected_daily_records"]
        for row in read_table_rows(data_dir, "data_sources")
    }
    expected = []
    for source_id, rows in read_history_by_source(
        data_dir, lambda row: succeeded(row) and row["source_id"] in registered_volumes
    ).items():
        inliers, passes = trim_outliers([row["total_records"] for row in rows])
        mean = Fraction(sum(inliers), len(inliers))
        proposed_volume = max(int(mean + Fraction(1, 2)), 1)
        expected.append(
            (
                source_id,
                len(rows),
                len(inliers),
                passes,
                float(mean),
                proposed_volume,
                registered_volumes[source_id],
            )
        )
    assert collect_sorted_tuples(
        learning.recalibrate_expected_volume(spark, data_dir)
    ) == sorted(expected)


def test_volume_change_points(spark, data_dir):
    expected = []
    for source_id, rows in read_history_by_source(data_dir, succeeded).items():
        values, dates = [row["total_records"] for row in rows], [
            row["batch_date"] for row in rows
        ]
        expected += [
            (
                source_id,
                dates[start],
                dates[end - 1],
                end - start,
                sum(values[start:end]) / (end - start),
            )
            for start, end in split_segments(values)
        ]
    assert collect_sorted_tuples(
        learning.volume_change_points(spark, data_dir)
    ) == sorted(expected)


def test_batch_anomaly_scores(spark, data_dir):
    def build_feature_vector(row: dict) -> np.ndarray:
        other_metrics = (
            row[name]
            for name in (
                "freshness_lag_minutes",
                "duplicate_rate",
                "null_rate",
                "record_count_delta",
            )
        )
        return np.array([1 - row["completeness_rate"], *other_metrics], dtype=float) / [
            0.05,
            180,
            0.02,
            0.03,
            0.35,
        ]

    expected = []
    for source_id, rows in read_history_by_source(data_dir).items():
        pre_cutoff_rows = [row for row in rows if row["batch_date"] < TRAINING_CUTOFF]
        baseline_rows = [
            row
            for row in pre_cutoff_rows
            if succeeded(row) and row["freshness_lag_minutes"] != 99999
        ]
        train_features = np.array([build_feature_vector(row) for row in baseline_rows])
        if len(train_features):
            centred = train_features - train_features.mean(axis=0)
            covariance = centred.T @ centred / len(train_features) + 0.01 * np.eye(5)
            for row in rows[len(pre_cutoff_rows) :]:
                deviation = build_feature_vector(row) - train_features.mean(axis=0)
                score = float(deviation @ np.linalg.solve(covariance, deviation))
                expected.append(
                    (source_id, row["batch_date"], len(train_features), score)
                )
    assert_same_rows(
        collect_sorted_tuples(learning.batch_anomaly_scores(spark, data_dir)),
        expected,
        tolerance=1e-7,
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_forecast_outperforms_per_source_median_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    train_history = read_history_by_source(
        data_dir, lambda row: row["batch_date"] < TRAINING_CUTOFF
    )
    medians = {
        source: statistics.median(row["total_records"] for row in rows)
        for source, rows in train_history.items()
    }
    forecast = collect_sorted_tuples(learning.volume_forecast(spark, data_dir))
    error = sum(abs(actual - predicted) for _, _, actual, predicted in forecast)
    assert error <= 0.9 * sum(
        abs(actual - medians[source]) for source, _, actual, _ in forecast
    )


def test_forecast_tracks_level_shift_and_weekly_seasonality(spark):
    def get_daily_volume(offset: int) -> int:
        return (100 if offset < -21 else 300) // (
            2 if day(offset).weekday() >= 5 else 1
        )

    rows = [
        {"batch_date": day(offset), "total_records": get_daily_volume(offset)}
        for offset in range(-84, 7)
    ]
    always_failing = {"source_id": 2, "total_records": 0, "failed_jobs_count": 1}
    rows += [
        always_failing,
        {**always_failing, "batch_date": day(-1)},
        {"source_id": 3},
    ]
    forecast = collect_sorted_tuples(
        volumes.volume_forecast(make_df(spark, DQ_METRICS, rows), day(0))
    )
    assert [row[0] for row in forecast] == [1] * 7 + [2]
    assert [row[3] for row in forecast] == pytest.approx(
        [row[2] for row in forecast], rel=0.1
    )


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_failure_risk_outperforms_global_and_per_source_baselines(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    source_rates, train_labels = {}, []
    for source_id, rows in read_history_by_source(data_dir).items():
        failures = [not succeeded(row) for row in rows]
        train_labels += [
            failed
            for failed, row in zip(failures, rows)
            if row["batch_date"] < TRAINING_CUTOFF
        ]
        source_rates |= {
            (source_id, row["batch_date"]): sum(failures[:i]) / max(i, 1)
            for i, row in enumerate(rows)
        }
    predictions = collect_sorted_tuples(learning.failure_risk(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        key for key in source_rates if key[1] >= TRAINING_CUTOFF
    )
    labels = [row[2] for row in predictions]
    scores = [row[3] for row in predictions]
    assert 0 < min(scores) and max(scores) < 1
    assert np.mean((np.array(scores) - labels) ** 2) < np.mean(
        (np.mean(train_labels) - labels) ** 2
    )
    assert area_under_curve(scores, labels) >= area_under_curve(
        [source_rates[row[:2]] for row in predictions], labels
    )


def test_predictions_do_not_leak_same_day_or_future_data(spark, awkward_dir):
    (metrics_df,) = read(spark, awkward_dir, DQ_METRICS)

    def perturb_from(start_date):
        delta = when(col("batch_date") >= start_date, 900).otherwise(0)
        perturbed_columns = {
            name: col(name) + delta for name in ("total_records", "failed_jobs_count")
        }
        return metrics_df.repartition(3).withColumns(perturbed_columns)

    def predict_volume(df):
        return collect_sorted_tuples(
            volumes.volume_forecast(df, TRAINING_CUTOFF).drop("actual_records")
        )

    def predict_risk(df):
        return collect_sorted_tuples(
            risks.failure_risk(df, TRAINING_CUTOFF)
            .filter(col("batch_date") <= day(-5))
            .drop("failed")
        )

    assert (
        predict_volume(perturb_from(TRAINING_CUTOFF))
        == predict_volume(metrics_df)
        != []
    )
    assert predict_risk(perturb_from(day(-5))) == predict_risk(metrics_df) != []


@pytest.mark.parametrize(
    "folder", ["awkward_dir", "small_dir", "sample_dir", "large_dir"]
)
def test_cluster_inertia_does_not_exceed_single_feature_quartile_baselines(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    profiles = np.array(
        collect_sorted_tuples(learning.source_profiles(spark, data_dir))
    )
    points = profiles[:, 1:7]
    assignments = profiles[:, 7]

    def get_defect_flags(row: dict) -> list[bool]:
        thresholds = {
            "freshness_lag_minutes": 180,
            "duplicate_rate": 0.02,
            "null_rate": 0.03,
            "record_count_delta": 0.35,
        }
        breaches = [
            abs(float(row[name])) > threshold for name, threshold in thresholds.items()
        ]
        return [*breaches, row["schema_drift_flag"], not succeeded(row)]

    def compute_squared_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        unique_labels, label_indices = np.unique(labels, return_inverse=True)
        squared = np.array(
            [
                ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
                for label in unique_labels
            ]
        )
        return squared[label_indices, np.arange(len(points))], squared.min(axis=0)

    defect_rates = [
        np.mean([get_defect_flags(row) for row in rows], axis=0)
        for _, rows in sorted(read_history_by_source(data_dir).items())
    ]
    assert np.allclose(points, defect_rates) and set(assignments) <= {0, 1, 2, 3}
    assigned_distances, nearest_distances = compute_squared_distances(assignments)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.95
    quartiles = (
        np.argsort(np.argsort(feature, kind="stable")) * 4 // len(points)
        for feature in points.T
    )
    assert assigned_distances.sum() <= min(
        compute_squared_distances(labels)[0].sum() for labels in quartiles
    )


def test_clusters_are_independent_of_row_order_and_partitioning(spark, sample_dir):
    (metrics_df,) = read(spark, sample_dir, DQ_METRICS)
    shuffled_df = metrics_df.orderBy(rand(4)).repartition(7)
    assert collect_sorted_tuples(
        clusters.source_profiles(shuffled_df)
    ) == collect_sorted_tuples(clusters.source_profiles(metrics_df))


@pytest.mark.parametrize("kinds", [1, 2, 3, 4])
def test_up_to_four_distinct_profiles_get_one_cluster_each(spark, kinds):
    defects = [{}, {"null_rate": 1}, {"duplicate_rate": 1}, {"failed_jobs_count": 1}][
        :kinds
    ] * 2
    metrics_df = make_df(
        spark,
        DQ_METRICS,
        [
            {"source_id": source_id, **defect}
            for source_id, defect in enumerate(defects)
        ],
    )
    assignments = [
        cluster
        for _, cluster in collect_sorted_tuples(
            clusters.source_profiles(metrics_df), "source_id", "cluster_id"
        )
    ]
    assert assignments[:kinds] == assignments[kinds:] and len(set(assignments)) == kinds
