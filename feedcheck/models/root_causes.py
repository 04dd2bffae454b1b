"""Root cause analysis for new threshold breaches, as a starting point for investigation.

Each function below analyzes one kind of evidence and proposes candidate causes for the metrics it could
explain. A cause has a `subject`, such as a column or an id, and a `score` from 0 to 1: the fraction of
the breach that it accounts for. Causes may overlap, so the scores of a breach need not sum to 1.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    format_string,
    inline,
    least,
    lit,
    nullif,
    percentile,
    pmod,
    row_number,
    struct,
    substring_index,
    unix_seconds,
    when,
    zeroifnull,
)

from feedcheck.functions.cells import count_missing_values
from feedcheck.functions.numbers import safe_divide
from feedcheck.functions.times import utc_midnight_plus_hours, minutes_between
from feedcheck.models.history import is_job_successful
from feedcheck.operators import admission, rules
from feedcheck.operators.failures import error_template
from feedcheck.operators.joins import join_lookup
from feedcheck.operators.merge import DAY_CUTOFF_HOUR
from feedcheck.operators.metrics import RECORD_COLUMNS, with_metrics
from feedcheck.operators.payloads import unexpected_key_sets
from feedcheck.operators.ranking import with_row_number
from feedcheck.operators.record_ids import duplicate_id_report_single_pass
from feedcheck.operators.record_profiles import missing_field_profile
from feedcheck.sources.scratch import checkpoint, materialize
from feedcheck.tables import BATCH_KEY
from feedcheck.thresholds import (
    COMPLETENESS,
    DEFAULT_THRESHOLDS,
    DRIFT,
    DUPLICATES,
    FAILED_JOBS,
    FRESHNESS,
    NULLS,
    RULES,
    VOLUME,
    ThresholdRule,
    Thresholds,
)

# Age at which a batch has half the weight of the latest one. A source's full history is still used.
HALF_WEIGHT_BATCHES = 7

# Weight of evidence that only coincides with a breach and does not account for any part of it.
_INDIRECT_EVIDENCE_WEIGHT = 0.4


def incident_root_causes(
    deliveries: DataFrame,
    records: DataFrame,
    sources: DataFrame,
    metrics: DataFrame,
    jobs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the candidate causes of each breach in the accepted deliveries, ranked from 1.

    `metrics` and `jobs` are the stored history. A breach with no candidates gets the cause 'unexplained'.
    """
    accepted = admission.get_accepted_deliveries(
        admission.validate_deliveries(deliveries, records, sources)
    )
    batches = materialize(
        with_metrics(accepted, records, "delivery_id").drop("reasons", "records_digest")
    )

    rules_by_flag = {
        "incomplete": (COMPLETENESS, NULLS),
        "repeating": (DUPLICATES,),
        "drifted": (DRIFT,),
    }
    flags = (
        rules.breaches_any(flag_rules, thresholds).alias(flag)
        for flag, flag_rules in rules_by_flag.items()
    )
    flagged_deliveries = batches.select("delivery_id", *flags).filter(
        " or ".join(rules_by_flag)
    )
    flagged_records = materialize(
        join_lookup(records, flagged_deliveries, ["delivery_id"])
    )

    incomplete = flagged_records.filter("incomplete")
    candidate_dfs = (
        _causes_from_headers(batches),
        _causes_from_fields(batches, incomplete),
        _causes_from_segments(batches, incomplete),
        _causes_from_duplicate_ids(flagged_records.filter("repeating")),
        _causes_from_payloads(batches, flagged_records.filter("drifted or incomplete")),
        _causes_from_outages(batches, deliveries, jobs),
        _causes_from_history(batches, metrics, thresholds),
    )
    causes = reduce(DataFrame.unionByName, candidate_dfs).filter(col("score") > 0)
    causes = causes.withColumn("metric_name", explode("explains")).withColumn(
        "score", least("score", lit(1.0))
    )

    breach_key = ["delivery_id", "metric_name"]
    breach_causes = (
        rules.find_breaches(batches, thresholds)
        .join(causes, breach_key, "left")
        .fillna({"cause": "unexplained", "score": 0.0})
        .select(
            "delivery_id",
            *BATCH_KEY,
            "metric_name",
            "severity",
            "observed",
            "cause",
            "subject",
            "score",
        )
    )
    # A very large delivery can have one candidate per status, which is too many to rank in one task.
    ordered = with_row_number(
        checkpoint(breach_causes), [*breach_key, desc("score"), "cause", "subject"]
    )
    first_positions = checkpoint(
        ordered.groupBy(*breach_key).agg(F.min("position").alias("first"))
    )
    rank = (col("position") - col("first") + 1).alias("cause_rank")
    return join_lookup(ordered, first_positions, breach_key).select(
        *breach_causes.columns, rank
    )


def _candidate_cause(
    explained_rules: Sequence[ThresholdRule],
    cause: str,
    score: Column,
    subject: Column | None = None,
) -> Column:
    return struct(
        lit([rule.metric for rule in explained_rules]).alias("explains"),
        lit(cause).alias("cause"),
        lit(subject).cast("string").alias("subject"),
        score.cast("double").alias("score"),
    )


def _explode_candidates(df: DataFrame, *candidates: Column) -> DataFrame:
    return df.select("delivery_id", inline(array(*candidates)))


def _causes_from_headers(batches: DataFrame) -> DataFrame:
    """Score header-level causes, such as empty or failed deliveries and lag split at the daily cutoff."""
    is_empty = col("total_records") == 0
    is_failed = col("failed_jobs_count") > 0
    no_event_times = col("newest_event_ts").isNull()
    day_cutoff = utc_midnight_plus_hours(col("batch_date"), DAY_CUTOFF_HOUR)
    lag = when(~no_event_times, col("freshness_lag_minutes"))
    excess_records = col("total_records") - col("expected_daily_records")
    error = nullif(error_template(col("error_message")), lit(""))
    return _explode_candidates(
        batches,
        _candidate_cause(
            [COMPLETENESS, FRESHNESS, NULLS, VOLUME], "empty_delivery", is_empty
        ),
        _candidate_cause(
            [VOLUME], "failed_job", is_failed & (excess_records < 0), error
        ),
        _candidate_cause(
            [VOLUME], "repeated_records", safe_divide(col("repeats"), excess_records)
        ),
        _candidate_cause([FRESHNESS], "no_event_times", no_event_times & ~is_empty),
        _candidate_cause(
            [FRESHNESS],
            "late_receipt",
            safe_divide(minutes_between(day_cutoff, col("received_at")), lag),
        ),
        _candidate_cause(
            [FRESHNESS],
            "stale_events",
            safe_divide(minutes_between(col("newest_event_ts"), day_cutoff), lag),
        ),
        _candidate_cause(
            [DRIFT],
            "declared_signature",
            lit(_INDIRECT_EVIDENCE_WEIGHT),
            col("schema_hash"),
        ),
        _candidate_cause(
            [FAILED_JOBS],
            "reported_error",
            when(error.isNotNull(), _INDIRECT_EVIDENCE_WEIGHT),
            error,
        ),
    )


def _causes_from_fields(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Score each column by its share of the missing values."""
    column = col("column_name")
    missing_count = col("missing_values")
    critical_count = when(column.isin(*RECORD_COLUMNS.critical), missing_count)
    return _explode_candidates(
        missing_field_profile(records)
        .drop("total_records")
        .join(batches, "delivery_id"),
        _candidate_cause(
            [COMPLETENESS],
            "missing_field",
            safe_divide(critical_count, col("missing_critical")),
            column,
        ),
        _candidate_cause(
            [NULLS],
            "missing_field",
            safe_divide(missing_count, col("missing_measured")),
            column,
        ),
    )


def _causes_from_segments(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Score each status and UTC hour segment by its attributable fraction of the missing values.

    This is the fraction that would disappear if the segment had the same missing rate as the other records.
    """
    hour = pmod(floor(unix_seconds("event_ts") / 3600), lit(24))
    segment = coalesce(
        concat(lit("status="), "by_status"), concat(lit("utc_hour="), "by_hour")
    )
    segment_counts = (
        records.withColumn("hour", hour)
        .select("*", expr("stack(2, status, null, null, hour) as (by_status, by_hour)"))
        .dropna(how="all", subset=["by_status", "by_hour"])
        .groupBy("delivery_id", "by_status", "by_hour")
        .agg(
            count("*").alias("size"),
            F.sum(count_missing_values(records, RECORD_COLUMNS.critical)).alias(
                "critical"
            ),
            F.sum(count_missing_values(records, RECORD_COLUMNS.measured)).alias(
                "measured"
            ),
        )
        .filter(col("measured") > 0)
        .withColumn("segment", segment)
    )

    def attributable_fraction(segment_col: str, total_col: str) -> Column:
        baseline_rate = safe_divide(
            col(total_col) - col(segment_col), col("total_records") - col("size")
        )
        return 1 - safe_divide(baseline_rate * col("total_records"), col(total_col))

    return _explode_candidates(
        segment_counts.join(batches, "delivery_id"),
        _candidate_cause(
            [COMPLETENESS],
            "record_segment",
            attributable_fraction("critical", "missing_critical"),
            col("segment"),
        ),
        _candidate_cause(
            [NULLS],
            "record_segment",
            attributable_fraction("measured", "missing_measured"),
            col("segment"),
        ),
    )


def _causes_from_duplicate_ids(records: DataFrame) -> DataFrame:
    """Attribute duplicate ids to a placeholder id, exact duplicates, or ids reused by different records."""
    duplicate_count = col("copies") - 1
    is_exact_duplicate = col("variants") == 1
    placeholder = when(
        col("variants") > 2,
        struct(duplicate_count.alias("repeats"), "external_record_id"),
    )
    summary = (
        duplicate_id_report_single_pass(records)
        .groupBy("delivery_id")
        .agg(
            F.sum(duplicate_count).alias("all"),
            F.sum(when(is_exact_duplicate, duplicate_count).otherwise(0)).alias(
                "plain"
            ),
            F.max(placeholder).alias("worst"),
        )
    )
    reused_count = col("all") - col("plain") - zeroifnull("worst.repeats")
    return _explode_candidates(
        summary,
        _candidate_cause(
            [DUPLICATES],
            "stand_in_id",
            col("worst.repeats") / col("all"),
            col("worst.external_record_id"),
        ),
        _candidate_cause([DUPLICATES], "plain_copies", col("plain") / col("all")),
        _candidate_cause([DUPLICATES], "reused_ids", reused_count / col("all")),
    )


def _causes_from_payloads(batches: DataFrame, records: DataFrame) -> DataFrame:
    """Score unexpected payload keys as direct evidence of schema drift and indirect evidence for missing values."""
    key_counts = (
        unexpected_key_sets(records)
        .withColumn("key", explode("keys"))
        .groupBy("delivery_id", "key")
        .agg(F.sum("records").alias("records"))
    )
    share = col("records") / col("total_records")
    return _explode_candidates(
        key_counts.join(batches, "delivery_id"),
        _candidate_cause([DRIFT], "new_payload_key", share, col("key")),
        _candidate_cause(
            [COMPLETENESS, NULLS],
            "new_payload_key",
            share * _INDIRECT_EVIDENCE_WEIGHT,
            col("key"),
        ),
    )


def _causes_from_outages(
    batches: DataFrame, deliveries: DataFrame, jobs: DataFrame
) -> DataFrame:
    """Score shared outages, where other sources failed on the same date with the same message.

    Both pending deliveries and stored jobs are considered.
    """
    outage_key = ["batch_date", "error_message"]
    attempts = deliveries.select("source_id", *outage_key, "job_status").union(
        jobs.select("source_id", *outage_key, "status")
    )
    outages = (
        attempts.filter((col("job_status") == "failed") & (col("error_message") != ""))
        .groupBy(*outage_key)
        .agg(count_distinct("source_id").alias("sources"))
    )
    first_line = substring_index("error_message", "\n", 1)
    return _explode_candidates(
        join_lookup(
            batches.filter(col("failed_jobs_count") > 0),
            checkpoint(outages),
            outage_key,
        ),
        _candidate_cause(
            [FAILED_JOBS], "shared_outage", 1 - 1 / col("sources"), first_line
        ),
    )


def _causes_from_history(
    batches: DataFrame, metrics: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Score recurring breaches and outdated volume expectations from each source's recency-weighted history."""
    age = (
        row_number().over(
            Window.partitionBy("source_id").orderBy(
                desc("batch_date"), desc("metric_id")
            )
        )
        - 1
    )
    weight = col("weight")
    breach_rates = (
        F.sum(when(rules.breaches_any([rule], thresholds), weight)) / F.sum(weight)
        for rule in RULES
    )
    baselines = (
        metrics.withColumn("weight", ceil(1000 / (1 + age / HALF_WEIGHT_BATCHES)))
        .groupBy("source_id")
        .agg(
            percentile(
                when(is_job_successful(), col("total_records")), 0.5, weight
            ).alias("usual_records"),
            array(*breach_rates).alias("shares"),
        )
    )
    median = col("usual_records")
    expected = col("expected_daily_records")
    explained_share = 1 - F.abs(
        safe_divide(col("total_records") - median, col("total_records") - expected)
    )
    return _explode_candidates(
        batches.join(baselines, "source_id"),
        _candidate_cause(
            [VOLUME],
            "outdated_expectation",
            explained_share,
            format_string("usually %.0f records", median),
        ),
        *(
            _candidate_cause(
                [rule],
                "recurring_defect",
                col("shares")[index] * _INDIRECT_EVIDENCE_WEIGHT,
            )
            for index, rule in enumerate(RULES)
        ),
    )
