"""Validate a table of proposed threshold profiles and backtest them against historical metrics."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat_ws,
    count,
    count_if,
    inline,
    isnan,
    lit,
    map_contains_key,
    map_from_entries,
    size,
    struct,
    when,
)

from feedcheck.functions.cells import first_matching_label
from feedcheck.operators.rules import badness, severity_for_level, explode_rules
from feedcheck.thresholds import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    FAILED_JOBS,
    GLOBAL,
    GRADED_RULES,
    REQUIRED_LIMITS,
    RULES,
    WARNING,
    ThresholdRule,
)

_REQUIRED_LEVEL_RULES = [
    (level, rule) for level, rules in REQUIRED_LIMITS.items() for rule in rules
]


def validate_thresholds(profiles: DataFrame) -> DataFrame:
    """Return one row per validation error in each profile, using the same checks as `Thresholds`."""
    return _check_profiles(profiles).select("profile_name", inline("problems"))


def threshold_what_if(profiles: DataFrame, metrics: DataFrame) -> DataFrame:
    """Count the warning and critical breaches each valid profile would have raised for each metric.

    The history is scanned once for all profiles, and only per-source breach counts are shuffled.
    """
    key_columns = ["profile_name", "metric_name"]
    valid_profiles = _check_profiles(profiles).filter(size("problems") == 0)
    threshold_builders = {
        f"{name}_level": partial(_signed_threshold, name)
        for name in (WARNING, CRITICAL)
    }
    profile_thresholds = valid_profiles.select(
        "profile_name", explode_rules(RULES, **threshold_builders)
    )
    severity = severity_for_level(
        col("badness"), col("warning_level"), col("critical_level")
    )
    breach_counts = (
        metrics.select("source_id", explode_rules(RULES, badness=badness))
        .join(profile_thresholds, "metric_name")
        .filter(severity.isNotNull())
        .groupBy(*key_columns, "source_id")
        .agg(*(count_if(severity == name).alias(name) for name in (WARNING, CRITICAL)))
        .groupBy(*key_columns)
        .agg(
            F.sum(WARNING).alias("warnings"),
            F.sum(CRITICAL).alias("criticals"),
            count("*").alias("affected_sources"),
        )
    )
    return (
        profile_thresholds.select(*key_columns)
        .join(breach_counts, key_columns, "left")
        .fillna(0)
    )


def _limit_key(level: str, rule: ThresholdRule) -> str:
    return f"{level}.{rule.key}"


def _limit(level: str, rule: ThresholdRule) -> Column:
    return col("limits")[_limit_key(level, rule)]


def _signed_threshold(severity: str, rule: ThresholdRule) -> Column:
    """Return the `badness` above which a profile raises `severity`, or null if the rule never raises it."""
    if rule in GRADED_RULES:
        return _limit(severity, rule) * rule.sign
    if rule == FAILED_JOBS and severity == CRITICAL:
        return _limit(GLOBAL, rule)
    return lit(DEFAULT_THRESHOLDS.limit(rule, severity)).cast("double")


def _check_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per profile, with a map of its required `limits` and an array of validation `problems`."""
    limit_key = concat_ws(".", "level_name", "threshold_key")
    entry = when(
        limit_key.isin(
            [_limit_key(level, rule) for level, rule in _REQUIRED_LEVEL_RULES]
        ),
        struct(limit_key, "limit_value"),
    )
    profile_limits = profiles.groupBy("profile_name").agg(
        map_from_entries(collect_set(entry)).alias("limits")
    )

    def build_error_array(checks: list[tuple[str, ThresholdRule, Column]]) -> Column:
        error_structs = (
            struct(
                lit(level).alias("level_name"),
                lit(rule.key).alias("threshold_key"),
                error.alias("problem"),
            )
            for level, rule, error in checks
        )
        return F.filter(array(*error_structs), lambda row: row["problem"].isNotNull())

    value_errors = build_error_array(
        [
            (level, rule, _value_error(level, rule))
            for level, rule in _REQUIRED_LEVEL_RULES
        ]
    )
    order_errors = build_error_array(
        [(CRITICAL, rule, _order_error(rule)) for rule in GRADED_RULES]
    )
    errors = when(size("problems") > 0, col("problems")).otherwise(order_errors)
    return profile_limits.withColumn("problems", value_errors).withColumn(
        "problems", errors
    )


def _value_error(level: str, rule: ThresholdRule) -> Column:
    limit = _limit(level, rule)
    return first_matching_label(
        {
            "missing": ~map_contains_key("limits", _limit_key(level, rule)),
            "not_finite": limit.isNull() | isnan(limit) | (F.abs(limit) == math.inf),
            "out_of_range": ~limit.between(rule.lowest, rule.highest),
        }
    )


def _order_error(rule: ThresholdRule) -> Column:
    return when(
        _limit(CRITICAL, rule) * rule.sign < _limit(WARNING, rule) * rule.sign,
        "wrong_order",
    )
