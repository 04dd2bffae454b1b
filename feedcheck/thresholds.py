"""Data quality rules and the thresholds at which they raise incidents."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from numbers import Real
from pathlib import Path
from typing import Any, NamedTuple

import yaml

WARNING = "warning"
CRITICAL = "critical"
GLOBAL = "global"


@dataclass(frozen=True)
class ThresholdRule:
    """Defines how a metric is compared against its threshold.

    Attributes:
        key: Key of the limit in the threshold config, or None if the limit is fixed.
        sign: 1 if the limit is an upper bound, -1 if it is a lower bound.
        absolute: Whether to compare the absolute value of the metric.
        lowest, highest: Inclusive range of valid values for the limit.
    """

    metric: str
    key: str | None
    sign: int = 1
    absolute: bool = False
    lowest: float = 0.0
    highest: float = math.inf


COMPLETENESS = ThresholdRule(
    "completeness_rate", "completeness_rate_min", sign=-1, highest=1.0
)
FRESHNESS = ThresholdRule(
    "freshness_lag_minutes",
    "freshness_lag_minutes_max",
    lowest=math.nextafter(0.0, 1.0),
)
DUPLICATES = ThresholdRule("duplicate_rate", "duplicate_rate_max", highest=1.0)
NULLS = ThresholdRule("null_rate", "null_rate_max", highest=1.0)
VOLUME = ThresholdRule(
    "record_count_delta", "record_count_delta_abs_max", absolute=True
)
DRIFT = ThresholdRule("schema_drift_flag", None)
FAILED_JOBS = ThresholdRule("failed_jobs_count", "failed_jobs_count_max")

# Rules with both a warning and a critical limit. Schema drift is always a warning and a failed job is always critical.
GRADED_RULES = (COMPLETENESS, FRESHNESS, DUPLICATES, NULLS, VOLUME)
RULES = (*GRADED_RULES, DRIFT, FAILED_JOBS)

# Limits the config must define at each level. At the global level, only the failed jobs limit is applied.
REQUIRED_LIMITS = {
    GLOBAL: (*GRADED_RULES, FAILED_JOBS),
    WARNING: GRADED_RULES,
    CRITICAL: GRADED_RULES,
}


class ThresholdConfigIssue(NamedTuple):
    """A single validation failure in a threshold config."""

    level_name: str
    threshold_key: str
    problem: str


class ThresholdError(ValueError):
    """Raised when a threshold config is invalid. `problems` lists all validation failures."""

    def __init__(self, problems: list[ThresholdConfigIssue]):
        self.problems = problems
        details = "; ".join(
            f"{level}.{key}: {problem}" for level, key, problem in problems
        )
        super().__init__(f"invalid thresholds: {details}")


class Thresholds:
    """A validated threshold config, built from `{level: {key: limit}}`. Unknown levels and keys are ignored."""

    def __init__(self, levels: Mapping[str, Any]):
        limits = {
            (level, key): limit
            for level in levels
            for key, limit in _as_mapping(levels[level]).items()
        }
        problems = _find_value_issues(limits) or _find_order_issues(limits)
        if problems:
            raise ThresholdError(problems)
        self._given = limits

    @classmethod
    def from_yaml(cls, path: str | Path) -> Thresholds:
        """Load a YAML file with a `global` section and a `severity` section of `warning` and `critical` limits."""
        config = _as_mapping(yaml.safe_load(Path(path).read_text(encoding="utf-8")))
        return cls({**_as_mapping(config.get("severity")), GLOBAL: config.get(GLOBAL)})

    def limit(self, rule: ThresholdRule, severity: str) -> float | None:
        """Return the limit beyond which `rule` triggers `severity`, or None if that severity does not apply."""
        if rule == DRIFT:
            return 0.0 if severity == WARNING else None
        if rule == FAILED_JOBS:
            return (
                float(self._given[GLOBAL, rule.key]) if severity == CRITICAL else None
            )
        return float(self._given[severity, rule.key])


def _as_mapping(section: Any) -> Mapping:
    return section if isinstance(section, Mapping) else {}


def _find_value_issues(
    limits: Mapping[tuple[str, str], Any],
) -> list[ThresholdConfigIssue]:
    def check_limit(level: str, rule: ThresholdRule) -> str | None:
        if (level, rule.key) not in limits:
            return "missing"
        limit = limits[level, rule.key]
        if type(limit) is bool or not (
            isinstance(limit, Real) and math.isfinite(limit)
        ):
            return "not_finite"
        return None if rule.lowest <= limit <= rule.highest else "out_of_range"

    return [
        ThresholdConfigIssue(level, rule.key, problem)
        for level, rules in REQUIRED_LIMITS.items()
        for rule in rules
        if (problem := check_limit(level, rule))
    ]


def _find_order_issues(
    limits: Mapping[tuple[str, str], float],
) -> list[ThresholdConfigIssue]:
    return [
        ThresholdConfigIssue(CRITICAL, rule.key, "wrong_order")
        for rule in GRADED_RULES
        if rule.sign * limits[CRITICAL, rule.key]
        < rule.sign * limits[WARNING, rule.key]
    ]


# Default limits for jobs that run without a threshold config.
_WARNING_LIMITS = {
    "completeness_rate_min": 0.95,
    "freshness_lag_minutes_max": 180,
    "duplicate_rate_max": 0.02,
    "null_rate_max": 0.03,
    "record_count_delta_abs_max": 0.35,
}
_CRITICAL_LIMITS = {
    "completeness_rate_min": 0.85,
    "freshness_lag_minutes_max": 720,
    "duplicate_rate_max": 0.10,
    "null_rate_max": 0.15,
    "record_count_delta_abs_max": 0.70,
}
DEFAULT_LEVELS = {
    GLOBAL: {**_WARNING_LIMITS, "failed_jobs_count_max": 0},
    WARNING: _WARNING_LIMITS,
    CRITICAL: _CRITICAL_LIMITS,
}
DEFAULT_THRESHOLDS = Thresholds(DEFAULT_LEVELS)
