"""DuckDB SQL equivalents of the `history` queries."""

from feedcheck.queries.measures_sql import classified_metrics_sql
from feedcheck.queries.reports_sql import UNRESOLVED_CONDITION


def _weighted_rates(over_clause: str = "") -> str:
    return ", ".join(
        f"sum({rate}::double * total_records) {over_clause} / nullif(sum(total_records) {over_clause}, 0) as {rate}"
        for rate in ("completeness_rate", "null_rate", "duplicate_rate")
    )


OWNER_SCORECARD_SQL = f"""
with members as (
    select source_id, unnest(['team', 'domain', 'all']) as scope, unnest([owner_team, domain, 'all']) as group_name
    from data_sources
), quality as (
    select scope, group_name, count(distinct source_id) as sources, count(metric_id) as batches,
           ifnull(sum(total_records), 0)::bigint as records,
           count(*) filter (failed_jobs_count > 0) as failed_batches,
           count(*) filter (schema_drift_flag) as drifted_batches, {_weighted_rates()}
    from members left join dq_metrics using (source_id)
    group by all
), waiting as (
    select scope, group_name, count(*) filter ({UNRESOLVED_CONDITION}) as open_incidents
    from members left join dq_incidents using (source_id)
    group by all
)
from quality join waiting using (scope, group_name)
"""

FRESHNESS_SLA_REPORT_SQL = """
select source_id, date_trunc('month', batch_date)::date as month_start, count(*) as batches,
       count(*) - count(lag) as untimed, count(*) filter (lag <= freshness_sla_minutes) as within_sla,
       within_sla / batches as sla_share,
       list(lag order by lag nulls last)[(19 * count(lag) + 19) // 20] as p95_lag, max(lag) as worst_lag
from (select *, nullif(freshness_lag_minutes, 99999) as lag from dq_metrics) join data_sources using (source_id)
group by source_id, month_start
"""

ROLLING_QUALITY_SQL = f"""
select source_id, batch_date, count(*) over week as batches,
       (sum(total_records) over week)::bigint as records,
       (sum(failed_jobs_count) over week)::bigint as failed_jobs, {_weighted_rates("over week")},
       max(nullif(freshness_lag_minutes, 99999)) over week as worst_lag
from dq_metrics
window week as (partition by source_id order by batch_date range interval 6 days preceding)
"""

INCIDENT_EPISODES_SQL = f"""
with marked as (
    select *, if(lag(batch_date) over series = batch_date - 1, null, batch_date) as fresh_start
    from dq_incidents
    window series as (partition by source_id, metric_name order by batch_date)
), dated as (
    select *, max(fresh_start) over (partition by source_id, metric_name order by batch_date) as start_date
    from marked
)
select source_id, metric_name, start_date, max(batch_date) as end_date, count(*) as days,
       count(*) filter (severity = 'critical') as critical_days, count(*) filter ({UNRESOLVED_CONDITION}) as open_days
from dated
group by all
"""

INCIDENT_RESOLUTION_TIMES_SQL = """
with durations as (
    select owner_team, severity,
           if(status = 'resolved' and resolved_at >= opened_at,
              (epoch_us(resolved_at) - epoch_us(opened_at)) / 6e7, null) as taken
    from dq_incidents join data_sources using (source_id)
)
select owner_team, severity, count(*) as incidents, count(taken) as timed_incidents, avg(taken) as mean_minutes,
       list(taken order by taken nulls last)[(count(taken) + 1) // 2] as median_minutes,
       list(taken order by taken nulls last)[(9 * count(taken) + 9) // 10] as p90_minutes
from durations
group by all
"""

_INCIDENT_INTERVALS_SQL = """
    select source_id, severity, timezone('UTC', opened_at)::date as opens,
           if(status = 'resolved', greatest(opens, timezone('UTC', resolved_at)::date), null) as closes
    from dq_incidents
    where status in ('open', 'acknowledged', 'resolved')
"""

INCIDENT_BACKLOG_SQL = f"""
with spans as (
    from ({_INCIDENT_INTERVALS_SQL}) join data_sources using (source_id)
), grid as (
    select owner_team,
           unnest((select generate_series(min(opens), max(ifnull(closes, opens)), interval 1 day) from spans)
               )::date as report_date
    from (select distinct owner_team from spans)
)
select owner_team, report_date,
       count(*) filter (opens = report_date) as opened, count(*) filter (closes = report_date) as closed,
       count(*) filter (opens <= report_date and ifnull(closes > report_date, true)) as backlog
from grid join spans using (owner_team)
group by all
"""

UNHEALTHY_SPELLS_SQL = f"""
with spans as (
    select *, max(ifnull(closes, opens)) over () as last_day from ({_INCIDENT_INTERVALS_SQL})
), days as (
    select source_id, day, last_day, if(bool_or(severity = 'critical'), 'critical', 'warning') as status
    from (select *, opens + unnest(range(ifnull(closes, last_day + 1) - opens))::int as day from spans)
    group by all
)
select source_id, status, min(day) as start_date, nullif(max(day), last_day) as end_date
from (select *, day - (rank() over (partition by source_id, status order by day))::int as spell from days)
group by source_id, status, spell, last_day
"""

RECOVERED_INCIDENTS_SQL = f"""
with since as (
    select incident_id, source_id, incident.batch_date, metric_name, later.batch_date as day,
           max(day) filter (later.severity is not null) over (partition by incident_id) as last_breach
    from dq_incidents incident join ({classified_metrics_sql("dq_metrics")}) later using (source_id, metric_name)
    where {UNRESOLVED_CONDITION} and later.batch_date >= incident.batch_date
)
select incident_id, source_id, batch_date, metric_name, min(day) as clean_since, count(*) as clean_batches
from since
where last_breach is null or day > last_breach
group by all
"""

INCIDENT_COOCCURRENCE_SQL = """
with fired as (
    select source_id, batch_date, metric_name, count(*) over (partition by metric_name) as batches
    from (select distinct source_id, batch_date, metric_name from dq_incidents)
)
select a.metric_name as metric_a, b.metric_name as metric_b, a.batches as batches_a, b.batches as batches_b,
       count(*) as batches_both, batches_both / (batches_a + batches_b - batches_both) as overlap
from fired a join fired b using (source_id, batch_date)
where a.metric_name < b.metric_name
group by 1, 2, 3, 4
"""

ERROR_MESSAGE_FAMILIES_SQL = """
select regexp_replace(split_part(ifnull(error_message, ''), chr(10), 1), '[^ ]*[0-9][^ ]*', '#', 'g') as template,
       count(*) as jobs, count(distinct source_id) as sources, min(batch_date) as first_batch_date,
       max(batch_date) as last_batch_date, min(job_id) as example_job_id
from ingestion_jobs
where status = 'failed'
group by all
"""
