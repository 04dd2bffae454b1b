import copy
import math
from collections import defaultdict
from decimal import Decimal

import pytest
import yaml

from feedcheck.operators.rules import build_incidents
from feedcheck.queries import checks
from feedcheck.tables import DATA_SOURCES, DQ_METRICS
from feedcheck.thresholds import (
    DEFAULT_LEVELS,
    DEFAULT_THRESHOLDS,
    NULLS,
    ThresholdError,
    Thresholds,
)
from tests.builders import day, make_df
from tests.support import read_table_rows, collect_sorted_tuples


def make_threshold_levels(**overrides: dict) -> dict:
    levels = {level: dict(limits) for level, limits in DEFAULT_LEVELS.items()}
    for level, limits in overrides.items():
        levels[level.rstrip("_")].update(limits)
    return levels


def compute_incidents(spark, metric_rows, thresholds=DEFAULT_THRESHOLDS):
    dated_rows = [
        {"batch_date": day(offset), **row} for offset, row in enumerate(metric_rows)
    ]
    sources = make_df(spark, DATA_SOURCES, [{"source_name": "100% 'feed'"}])
    return build_incidents(make_df(spark, DQ_METRICS, dated_rows), sources, thresholds)


def test_value_equal_to_threshold_is_not_a_breach(spark):
    incidents = compute_incidents(
        spark, [{"completeness_rate": rate} for rate in (0.95, 0.9499, 0.85, 0.8499)]
    )
    assert collect_sorted_tuples(
        incidents, "batch_date", "severity", "threshold_value"
    ) == [
        (day(1), "warning", Decimal("0.95")),
        (day(2), "warning", Decimal("0.95")),
        (day(3), "critical", Decimal("0.85")),
    ]


def test_one_row_can_breach_all_seven_rules(spark):
    metrics = {
        "completeness_rate": 0.5,
        "freshness_lag_minutes": 99999,
        "duplicate_rate": 0.5,
        "null_rate": 0.5,
    }
    row = {
        **metrics,
        "record_count_delta": -1,
        "schema_drift_flag": True,
        "failed_jobs_count": 1,
    }
    severity_by_metric = dict(
        collect_sorted_tuples(
            compute_incidents(spark, [row]), "metric_name", "severity"
        )
    )
    assert severity_by_metric == {
        **dict.fromkeys(row, "critical"),
        "schema_drift_flag": "warning",
    }


def test_incident_message_keeps_sign_and_avoids_scientific_notation(spark):
    thresholds = Thresholds(
        make_threshold_levels(warning={"record_count_delta_abs_max": 0.0005})
    )
    assert collect_sorted_tuples(
        compute_incidents(spark, [{"record_count_delta": -0.25}], thresholds),
        "title",
        "details",
    ) == [
        (
            "WARNING: 100% 'feed' breached record_count_delta",
            "Source 100% 'feed' breached record_count_delta on 2025-06-01. "
            "Observed value: -0.2500; threshold: 0.0005.",
        )
    ]


def test_failed_jobs_count_is_the_only_global_threshold_applied(spark):
    thresholds = Thresholds(
        make_threshold_levels(global_={"failed_jobs_count_max": 1, "null_rate_max": 0})
    )
    incidents = compute_incidents(
        spark,
        [{"failed_jobs_count": 1, "null_rate": 0.01}, {"failed_jobs_count": 2}],
        thresholds,
    )
    assert collect_sorted_tuples(
        incidents, "batch_date", "metric_name", "threshold_value"
    ) == [(day(1), "failed_jobs_count", 1)]


def test_all_threshold_config_errors_are_reported_together():
    levels = make_threshold_levels(
        warning={
            "null_rate_max": 3,
            "duplicate_rate_max": True,
            "freshness_lag_minutes_max": 0,
        },
        critical={"null_rate_max": math.nan, "completeness_rate_min": 0.99},
    )
    del levels["global"]["failed_jobs_count_max"]
    with pytest.raises(
        ThresholdError, match="global.failed_jobs_count_max: missing"
    ) as exc_info:
        Thresholds(levels)
    assert exc_info.value.problems == [
        ("global", "failed_jobs_count_max", "missing"),
        ("warning", "freshness_lag_minutes_max", "out_of_range"),
        ("warning", "duplicate_rate_max", "not_finite"),
        ("warning", "null_rate_max", "out_of_range"),
        ("critical", "null_rate_max", "not_finite"),
    ]


def test_critical_thresholds_may_equal_but_not_be_stricter_than_warning():
    Thresholds(make_threshold_levels(critical=DEFAULT_LEVELS["warning"]))
    with pytest.raises(
        ThresholdError,
        match="completeness_rate_min: wrong_order; .*null_rate_max: wrong_order",
    ):
        Thresholds(
            make_threshold_levels(
                critical={"completeness_rate_min": 0.96, "null_rate_max": 0.01}
            )
        )


def test_thresholds_are_read_from_yaml(tmp_path):
    levels = copy.deepcopy(make_threshold_levels(warning={"null_rate_max": 0.05}))
    path = tmp_path / "limits.yml"
    path.write_text(
        yaml.safe_dump({"global": levels.pop("global"), "severity": levels})
    )
    assert Thresholds.from_yaml(path).limit(NULLS, "warning") == 0.05
    path.write_text("- not a mapping")
    with pytest.raises(ThresholdError, match="missing"):
        Thresholds.from_yaml(path)


def test_profile_table_validation_matches_single_config_validation(spark, data_dir):
    profiles = defaultdict(lambda: defaultdict(dict))
    for row in read_table_rows(data_dir, "threshold_profiles"):
        profiles[row["profile_name"]][row["level_name"]][row["threshold_key"]] = row[
            "limit_value"
        ]
    expected = []
    for name, levels in profiles.items():
        try:
            Thresholds(levels)
        except ThresholdError as error:
            expected += [(name, *problem) for problem in error.problems]
    assert collect_sorted_tuples(checks.validate_thresholds(spark, data_dir)) == sorted(
        expected
    )
