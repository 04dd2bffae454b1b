"""DuckDB SQL equivalents of the queries in `reports`, using their default arguments."""

from feedcheck.queries.measures_sql import METRIC_COLUMNS_SQL

UNRESOLVED_CONDITION = "status in ('open', 'acknowledged')"
_SOURCE_LABELS_SQL = (
    "(select source_id, source_name, domain, owner_team from data_sources)"
)


def source_status_sql(metrics_table: str, incidents_table: str) -> str:
    """Build the SQL for each active source's health status from the given metrics and incidents tables."""
    return f"""
select source_id, source_name, domain, owner_team, batch_date as last_batch_date,
       if(batch_date is null, 'no_data',
          if(list_contains(severities, 'critical'), 'critical',
             if(severities is not null or schema_drift_flag, 'warning', 'healthy'))) as status,
       {METRIC_COLUMNS_SQL}, ifnull(len(severities), 0) as open_incidents
from (from data_sources where is_active)
left join (from {metrics_table} qualify batch_date = max(batch_date) over (partition by source_id)) using (source_id)
left join (
    select source_id, list(severity) as severities from {incidents_table} where {UNRESOLVED_CONDITION} group by all
) using (source_id)
"""


MART_SOURCE_STATUS_SQL = source_status_sql("dq_metrics", "dq_incidents")

MART_DAILY_QUALITY_SQL = f"""
select batch_date as metric_date, * exclude (source_id, metric_id, batch_date)
from {_SOURCE_LABELS_SQL} join dq_metrics using (source_id)
"""

MART_INCIDENT_SUMMARY_SQL = f"""
select incident_id, batch_date, * exclude (source_id, incident_id, batch_date)
from {_SOURCE_LABELS_SQL} join dq_incidents using (source_id)
"""

LAST_WEEK_QUALITY_SQL = (
    f"from ({MART_DAILY_QUALITY_SQL}) where metric_date >= date '2025-05-29'"
)

RECENT_QUALITY_SQL = f"""
from ({MART_DAILY_QUALITY_SQL})
where metric_date >= date '2025-04-06'
order by metric_date, source_name
"""

STATUS_KPIS_SQL = f"""
select count(*) as sources,
       count(*) filter (status = 'critical') as critical_sources,
       count(*) filter (status = 'warning') as warning_sources,
       ifnull(sum(open_incidents), 0)::bigint as open_incidents
from ({MART_SOURCE_STATUS_SQL})
"""

STATUS_BOARD_SQL = f"""
select * exclude (source_id, last_batch_date, schema_drift_flag, failed_jobs_count),
       row_number() over (order by status, source_name) as position
from ({MART_SOURCE_STATUS_SQL})
"""

STATUS_REPORT_SQL = f"""
select * exclude (source_id) replace (
    upper(status[1]) || replace(status[2:], '_', ' ') as status,
    round_even(completeness_rate::double * 1000, 0) / 1000 as completeness_rate,
    round_even(duplicate_rate::double * 1000, 0) / 1000 as duplicate_rate,
    round_even(null_rate::double * 1000, 0) / 1000 as null_rate,
    round_even(record_count_delta::double * 1000, 0) / 1000 as record_count_delta
)
from ({MART_SOURCE_STATUS_SQL})
"""

TRIAGE_ORDER_SQL = f"""
select *,
       row_number() over (
           order by list_position(['critical', 'warning', 'no_data', 'healthy'], status),
                    open_incidents desc, source_name
       ) as priority_position,
       row_number() over (order by status, open_incidents desc, source_name) as text_position
from ({MART_SOURCE_STATUS_SQL})
"""

LATEST_METRICS_SQL = f"""
select source_name, metric_date, {METRIC_COLUMNS_SQL}, total_records
from ({RECENT_QUALITY_SQL})
qualify metric_date = max(metric_date) over (partition by source_name)
"""

REPORTING_SOURCES_SQL = f"""
select source_name, row_number() over (order by source_name) as position
from ({RECENT_QUALITY_SQL})
group by source_name
"""

SOURCE_METRIC_SERIES_SQL = f"""
select source_name, metric_name, metric_date, value
from (
    unpivot (select source_name, metric_date, columns('_rate|_lag_|_delta|_jobs_')::double
             from ({RECENT_QUALITY_SQL}))
    on columns(* exclude (source_name, metric_date)) into name metric_name value value
)
"""

METRIC_TIME_SERIES_SQL = f"""
select unnest(['completeness_rate', 'duplicate_rate']) as panel,
       cast(metric_date as timestamp) as time, source_name as metric,
       unnest([completeness_rate, duplicate_rate])::double as value
from ({MART_DAILY_QUALITY_SQL})
order by time
"""

SOURCE_TREND_SQL = f"""
select *, row_number() over (partition by source_name order by metric_date desc) as position
from ({MART_DAILY_QUALITY_SQL})
qualify position <= 14
"""

OPEN_INCIDENT_COUNTS_SQL = f"""
select source_id, count(*) as open_incidents, count_if(severity = 'critical')::bigint as critical_incidents
from dq_incidents
where {UNRESOLVED_CONDITION}
group by all
"""

OPEN_INCIDENT_TOTAL_SQL = f"select count(*) filter ({UNRESOLVED_CONDITION}) as open_incidents from dq_incidents"

RECENT_INCIDENTS_SQL = f"""
select *, row_number() over (order by opened_at desc, incident_id desc) as position
from ({MART_INCIDENT_SUMMARY_SQL})
qualify position <= 200
"""

INCIDENTS_BY_STATUS_SQL = f"""
select unnest(list_intersect(['all', 'open', 'acknowledged', 'resolved'], ['all', status])) as status_filter,
       opened_at, batch_date, source_name, severity, status, metric_name, metric_value, threshold_value, title
from ({RECENT_INCIDENTS_SQL})
"""

OPEN_INCIDENT_QUEUE_SQL = f"""
select *, row_number() over (order by severity, opened_at desc, incident_id desc) as position
from ({MART_INCIDENT_SUMMARY_SQL})
where {UNRESOLVED_CONDITION}
"""

BATCH_AUDIT_SQL = f"""
select source_name, batch_date, received_at, schema_version,
       schema_hash is distinct from expected_schema_hash as schema_drift, row_count, job_status, error_message
from raw_batches
natural join {_SOURCE_LABELS_SQL}
natural join (select job_id, status as job_status, error_message from ingestion_jobs)
order by batch_date desc, source_name
"""
