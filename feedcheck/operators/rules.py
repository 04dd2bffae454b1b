"""Evaluate metrics against thresholds and format breaches as incidents."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, upper, when

from feedcheck.functions.cells import format_template
from feedcheck.tables import BATCH_KEY, DQ_INCIDENTS, INCIDENT_KEY
from feedcheck.thresholds import (
    CRITICAL,
    DEFAULT_THRESHOLDS,
    RULES,
    WARNING,
    ThresholdRule,
    Thresholds,
)

INCIDENT_COLUMNS = (
    *INCIDENT_KEY,
    "metric_value",
    "threshold_value",
    "severity",
    "status",
    "title",
    "details",
)

# The reported metric_value uses a wider decimal type than the incidents table, so that any stored metric fits.
_REPORTED_TYPES = {
    "metric_value": "decimal(14,4)",
    "threshold_value": DQ_INCIDENTS.types["threshold_value"],
}

# Incident message templates.
TITLE_TEMPLATE = "{severity}: {source_name} breached {metric_name}"
DETAILS_TEMPLATE = "Source {source_name} breached {metric_name} on {batch_date}. Observed value: {observed}; threshold: {limit_text}."


def badness(rule: ThresholdRule) -> Column:
    """Return the rule's metric as a double, sign-adjusted so that higher is always worse."""
    value = col(rule.metric).cast("double")
    return (F.abs(value) if rule.absolute else value) * rule.sign


def severity_for_level(
    level: Column, warning_level: Column, critical_level: Column
) -> Column:
    """Return the severity of a `badness` value given sign-adjusted thresholds. Equality is not a breach."""
    return when(level > critical_level, CRITICAL).when(level > warning_level, WARNING)


def severity(
    rule: ThresholdRule, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return 'critical', 'warning' or null for the rule's metric in a metric row."""
    limits = (thresholds.limit(rule, level) for level in (WARNING, CRITICAL))
    return severity_for_level(
        badness(rule),
        *(lit(None if limit is None else limit * rule.sign) for limit in limits),
    )


def breaches_any(
    rules: Sequence[ThresholdRule] = RULES, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return whether a metric row breaches at least one of the rules."""
    return coalesce(*(severity(rule, thresholds) for rule in rules)).isNotNull()


def explode_rules(
    rules: Sequence[ThresholdRule], **column_builders: Callable[[ThresholdRule], Column]
) -> Column:
    """Build a `select` expression that yields one row per rule, with `metric_name` and the given columns."""
    rule_structs = (
        struct(
            lit(rule.metric).alias("metric_name"),
            *(
                build_column(rule).alias(name)
                for name, build_column in column_builders.items()
            ),
        )
        for rule in rules
    )
    return inline(array(*rule_structs))


def classify_metrics(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Explode each metric row into one row per rule and assign its severity.

    Adds `metric_name`, `rule_number`, the `observed` value, its `severity`, the breached `limit` and
    its string form `limit_text`. The last three are null when the rule passes.
    """

    def make_limit_formatter(level: str) -> Callable[[ThresholdRule], Column]:
        # Format the limit in Python, because Spark would render 0.0005 as 5.0E-4.
        return lambda rule: lit(repr(thresholds.limit(rule, level)))

    rule_results = explode_rules(
        rules,
        rule_number=lambda rule: lit(RULES.index(rule) + 1),
        observed=lambda rule: col(rule.metric).cast("double"),
        severity=lambda rule: severity(rule, thresholds),
        warning_text=make_limit_formatter(WARNING),
        critical_text=make_limit_formatter(CRITICAL),
    )
    severity_col = col("severity")
    limit_text = when(severity_col == CRITICAL, col("critical_text")).when(
        severity_col == WARNING, col("warning_text")
    )
    return (
        metrics.select("*", rule_results)
        .withColumns({"limit": limit_text.cast("double"), "limit_text": limit_text})
        .drop("warning_text", "critical_text")
    )


def find_breaches(
    metrics: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Return the rows of `classify_metrics` with a non-null severity."""
    return classify_metrics(metrics, thresholds, rules).filter(
        col("severity").isNotNull()
    )


def format_breaches(breaches: DataFrame) -> DataFrame:
    """Add the remaining `INCIDENT_COLUMNS` to breaches without losing precision. Requires `source_name`."""
    observed, limit = (
        col(name).cast("decimal(38,4)") for name in ("observed", "limit")
    )
    template_args = {"severity": upper("severity"), "observed": observed}
    return breaches.withColumns(
        {
            "metric_value": observed,
            "threshold_value": limit,
            "status": lit("open"),
            "title": format_template(TITLE_TEMPLATE, **template_args),
            "details": format_template(DETAILS_TEMPLATE, **template_args),
        }
    )


def build_incidents(
    metrics: DataFrame,
    sources: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    rules: Sequence[ThresholdRule] = RULES,
) -> DataFrame:
    """Build one open incident per breached rule for each metric row of a registered source."""
    breaches = find_breaches(
        metrics.select(*BATCH_KEY, *(rule.metric for rule in rules)), thresholds, rules
    )
    enriched_breaches = breaches.join(
        sources.select("source_id", "source_name"), "source_id"
    )
    decimal_casts = {
        name: col(name).cast(data_type) for name, data_type in _REPORTED_TYPES.items()
    }
    return (
        format_breaches(enriched_breaches)
        .withColumns(decimal_casts)
        .select(*INCIDENT_COLUMNS)
    )
