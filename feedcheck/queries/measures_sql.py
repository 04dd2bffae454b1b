"""DuckDB SQL equivalents of the `measures` queries."""

METRIC_COLUMNS_SQL = """completeness_rate, freshness_lag_minutes, duplicate_rate, null_rate, record_count_delta,
       schema_drift_flag, failed_jobs_count"""

ACTIVE_SOURCES_SQL = """
select * exclude (is_active, created_at), row_number() over (order by source_id) as position
from data_sources
where is_active
"""

BACKFILL_GRID_SQL = """
with due as (
    select source_id, date '2025-06-01' + unnest(range(30))::int as batch_date
    from data_sources
    where is_active
)
select source_id, batch_date, count(delivery_id) as attempts,
       min(received_at) as first_received_at, max(received_at) as last_received_at
from due left join deliveries using (source_id, batch_date)
group by all
"""

ADMIT_DELIVERIES_SQL = """
with counted as (
    select delivery_id, count(*) as total,
           count(*) filter (
               payload is null or (not isnan(amount) and try_cast(amount::varchar as decimal(12,2)) is null)
           ) as bad
    from delivered_records
    group by all
)
select delivery_id, source_id, batch_date,
       coalesce(total, 0) as total_records, coalesce(bad, 0) as bad_records,
       case when is_active is null then 'unknown_source'
            when not is_active then 'inactive_source'
            when bad > 0 then 'invalid'
            when row_number() over (
                partition by source_id, batch_date, coalesce(bad, 0) > 0
                order by received_at desc, delivery_id desc
            ) > 1 then 'superseded'
            else 'accepted' end as verdict
from deliveries left join counted using (delivery_id) left join data_sources using (source_id)
"""

ACCEPTED_DELIVERIES_SQL = f"""
select d.*, total_records
from deliveries d join ({ADMIT_DELIVERIES_SQL}) using (delivery_id)
where verdict = 'accepted'
"""

LOST_BATCHES_SQL = f"""
select source_id, batch_date, source_name, owner_team,
       if(attempts = 0, 'never_delivered', 'all_deliveries_invalid') as cause, attempts, expected_daily_records
from ({BACKFILL_GRID_SQL}) join data_sources using (source_id)
anti join ({ACCEPTED_DELIVERIES_SQL}) using (source_id, batch_date)
"""


def metrics_sql(headers: str, records: str, join_key: str) -> str:
    """Build SQL that computes quality metrics for each row of `headers` from `records`, joined on `join_key`."""
    return f"""
with counted as (
    select {join_key}, count(*) as n,
           3 * n - count(external_record_id) - count(event_ts) - count(customer_id) as critical,
           critical + 2 * n - count(*) filter (not isnan(amount::double)) - count(status) as measured,
           count(external_record_id) - count(distinct external_record_id) as repeats,
           max(event_ts) as newest
    from {records}
    group by {join_key}
)
select {join_key}, source_id, batch_date,
       printf('%.4f', coalesce(1 - critical / (3 * n), 0))::double as completeness_rate,
       printf('%.2f', greatest(0, coalesce((epoch_us(received_at) - epoch_us(newest)) / 1e6 / 60, 99999))
           )::double as freshness_lag_minutes,
       printf('%.4f', coalesce(repeats / n, 0))::double as duplicate_rate,
       printf('%.4f', coalesce(measured / (5 * n), 1))::double as null_rate,
       printf('%.4f', (coalesce(n, 0) - expected_daily_records) / expected_daily_records
           )::double as record_count_delta,
       schema_hash <> expected_schema_hash as schema_drift_flag,
       (job_status = 'failed')::int as failed_jobs_count,
       coalesce(n, 0) as total_records
from {headers} left join counted using ({join_key}) join data_sources using (source_id)
"""


QUALITY_METRICS_SQL = metrics_sql("deliveries", "delivered_records", "delivery_id")
ACCEPTED_METRICS_SQL = metrics_sql(
    f"({ACCEPTED_DELIVERIES_SQL})", "delivered_records", "delivery_id"
)


def _select_metric_sql(column: str) -> str:
    return f"select delivery_id, source_id, batch_date, {column} from ({QUALITY_METRICS_SQL})"


TOTAL_RECORDS_SQL = _select_metric_sql("total_records")
COMPLETENESS_RATE_SQL = _select_metric_sql("completeness_rate")
NULL_RATE_SQL = _select_metric_sql("null_rate")
DUPLICATE_RATE_SQL = _select_metric_sql("duplicate_rate")
FRESHNESS_LAG_SQL = _select_metric_sql("freshness_lag_minutes")
RECORD_COUNT_DELTA_SQL = _select_metric_sql("record_count_delta")
SCHEMA_DRIFT_FLAG_SQL = _select_metric_sql("schema_drift_flag")
FAILED_JOBS_COUNT_SQL = _select_metric_sql("failed_jobs_count")

TABLE_QUALITY_METRICS_SQL = """
with counted as (
    select coalesce(strftime(l_shipdate, '%Y-%m'), 'none') as batch_month, count(*) as n,
           3 * n - count(l_orderkey) - count(l_linenumber) - count(l_partkey) as critical,
           2 * n - count(*) filter (not isnan(l_extendedprice)) - count(l_linestatus) as other,
           count(l_orderkey || '/' || l_linenumber) as ids,
           count(distinct l_orderkey || '/' || l_linenumber) as distinct_ids
    from lineitem
    group by 1
)
select batch_month, n as total_records, 1 - critical / (3 * n) as completeness_rate,
       (critical + other) / (5 * n) as null_rate, (ids - distinct_ids) / n as duplicate_rate
from counted
"""


def classified_metrics_sql(metrics: str) -> str:
    """Build SQL that returns the severity and breached default threshold for each `metrics` row and rule."""
    return f"""
with limits(rule_number, metric_name, sign, warning, critical) as (
    values (1, 'completeness_rate', -1, '0.95', '0.85'),
           (2, 'freshness_lag_minutes', 1, '180.0', '720.0'),
           (3, 'duplicate_rate', 1, '0.02', '0.1'),
           (4, 'null_rate', 1, '0.03', '0.15'),
           (5, 'record_count_delta', 1, '0.35', '0.7'),
           (6, 'schema_drift_flag', 1, '0.0', null),
           (7, 'failed_jobs_count', 1, null, '0.0')
), observations as (
    unpivot (select source_id, batch_date, columns('_rate|_lag_|_delta|_flag|_jobs_')::double from {metrics})
    on {METRIC_COLUMNS_SQL} into name metric_name value observed
)
select source_id, batch_date, metric_name, rule_number, observed, sign,
       sign * if(metric_name = 'record_count_delta', abs(observed), observed) as badness,
       case when badness > sign * critical::double then 'critical'
            when badness > sign * warning::double then 'warning' end as severity,
       case severity when 'critical' then critical when 'warning' then warning end as crossed
from observations join limits using (metric_name)
"""


def incidents_sql(metrics: str) -> str:
    """Build SQL that returns each breach in `metrics` with its title, details and `rule_number`."""
    return f"""
select source_id, batch_date, metric_name, rule_number,
       observed::decimal(14,4) as metric_value,
       crossed::decimal(12,4) as threshold_value, severity, 'open' as status,
       printf('%s: %s breached %s', upper(severity), source_name, metric_name) as title,
       printf('Source %s breached %s on %s. Observed value: %.4f; threshold: %s.',
              source_name, metric_name, batch_date::varchar, observed, crossed) as details
from ({classified_metrics_sql(metrics)}) join data_sources using (source_id)
where severity is not null
"""


CLASSIFY_SEVERITY_SQL = f"""
select source_id, batch_date, metric_name, observed, severity, crossed::double as crossed_limit
from ({classified_metrics_sql("dq_metrics")})
where rule_number <= 5
"""

BUILD_INCIDENTS_SQL = (
    f"select * exclude (rule_number) from ({incidents_sql('dq_metrics')})"
)
DRIFT_INCIDENTS_SQL = (
    f"select * from ({BUILD_INCIDENTS_SQL}) where metric_name = 'schema_drift_flag'"
)
FAILED_JOB_INCIDENTS_SQL = (
    f"select * from ({BUILD_INCIDENTS_SQL}) where metric_name = 'failed_jobs_count'"
)
INCIDENT_TEXT_SQL = f"select source_id, batch_date, metric_name, title, details from ({BUILD_INCIDENTS_SQL})"
