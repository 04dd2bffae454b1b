"""DuckDB SQL equivalents of the `merges` queries with their default arguments."""

from feedcheck.queries.measures_sql import (
    ACCEPTED_DELIVERIES_SQL,
    ACCEPTED_METRICS_SQL,
    ADMIT_DELIVERIES_SQL,
    METRIC_COLUMNS_SQL,
    incidents_sql,
)
from feedcheck.queries.reports_sql import source_status_sql

RUN_TIMESTAMP_SQL = "timestamptz '2025-07-05 00:00:00+00'"
_ROW_NUMBER_SQL = "row_number() over (order by batch_date, source_id)"

STORED_ACCEPTED_METRICS_SQL = f"""
select * replace (
    completeness_rate::decimal(7,4) as completeness_rate,
    freshness_lag_minutes::decimal(12,2) as freshness_lag_minutes,
    duplicate_rate::decimal(7,4) as duplicate_rate,
    null_rate::decimal(7,4) as null_rate,
    record_count_delta::decimal(9,4) as record_count_delta
), {_ROW_NUMBER_SQL} as serial
from ({ACCEPTED_METRICS_SQL})
"""


def _max_id_sql(column: str, *tables: str) -> str:
    return f"greatest(0, {', '.join(f'(select max({column}) from {table})' for table in tables)})"


UPSERT_SOURCES_SQL = f"""
with incoming as (
    from source_updates
    where columns(*) is not null and expected_daily_records > 0 and freshness_sla_minutes > 0
    qualify update_id = max(update_id) over (partition by source_name)
)
select source_name,
       ifnull(source_id, {_max_id_sql("source_id", "data_sources")}
                         + row_number() over (partition by source_id order by source_name)) as source_id,
       incoming.* exclude (update_id, source_name), true as is_active,
       ifnull(created_at, {RUN_TIMESTAMP_SQL}) as created_at, if(is_active is null, 'inserted', 'updated') as outcome
from incoming left join data_sources using (source_name)
union all by name
select *, 'kept' as outcome from data_sources anti join incoming using (source_name)
"""

UPSERT_JOBS_SQL = f"""
with incoming as ({ACCEPTED_DELIVERIES_SQL})
select source_id, batch_date, ifnull(job_id, {_max_id_sql("job_id", "ingestion_jobs")} + {_ROW_NUMBER_SQL}) as job_id,
       timezone('UTC', batch_date + interval 30 hours) as started_at, received_at as finished_at,
       job_status as status, incoming.error_message, total_records as inserted_records,
       if(job_id is null, 'inserted', 'updated') as outcome
from incoming left join ingestion_jobs using (source_id, batch_date)
union all by name
select *, 'kept' as outcome from ingestion_jobs anti join incoming using (source_id, batch_date)
"""

UPSERT_METRICS_SQL = f"""
with incoming as ({STORED_ACCEPTED_METRICS_SQL})
select source_id, batch_date, ifnull(metric_id, {_max_id_sql("metric_id", "dq_metrics")} + serial) as metric_id,
       {METRIC_COLUMNS_SQL}, total_records, {RUN_TIMESTAMP_SQL} as calculated_at,
       if(metric_id is null, 'inserted', 'updated') as outcome
from incoming left join (select source_id, batch_date, metric_id from dq_metrics) using (source_id, batch_date)
union all by name
select *, 'kept' as outcome from dq_metrics anti join incoming using (source_id, batch_date)
"""


def merged_incidents_sql(breaches_sql: str) -> str:
    """Build SQL for the incident table after upserting breaches, each with a title, details and `new_id`."""
    return f"""
with incoming as ({breaches_sql})
select source_id, batch_date, metric_name, ifnull(incident_id, new_id) as incident_id,
       incoming.metric_value, incoming.threshold_value, incoming.severity,
       ifnull(nullif(stored.status, 'resolved'), 'open') as status, incoming.title, incoming.details,
       ifnull(opened_at, {RUN_TIMESTAMP_SQL}) as opened_at, resolved_at,
       case when stored.status is null then 'inserted'
            when stored.status = 'resolved' then 'reopened'
            else 'refreshed' end as outcome
from incoming left join dq_incidents stored using (source_id, batch_date, metric_name)
union all by name
select *, 'kept' as outcome from dq_incidents anti join incoming using (source_id, batch_date, metric_name)
"""


UPSERT_INCIDENTS_SQL = merged_incidents_sql(f"""
with measured as ({STORED_ACCEPTED_METRICS_SQL})
select breaches.*, {_max_id_sql("incident_id", "dq_incidents")} + (serial - 1) * 7 + rule_number as new_id
from ({incidents_sql(f"({ACCEPTED_METRICS_SQL})")}) breaches join measured using (source_id, batch_date)
""")

REPLACE_BATCHES_SQL = f"""
with incoming as ({ACCEPTED_DELIVERIES_SQL})
select {_max_id_sql("batch_id", "raw_batches", "raw_records")} + {_ROW_NUMBER_SQL} as batch_id, source_id, batch_date,
       received_at, schema_hash, total_records as row_count, total_records as stored_records,
       if(occupied, 'replaced', 'inserted') as outcome
from incoming
left join (select distinct source_id, batch_date, true as occupied from raw_batches) using (source_id, batch_date)
union all
select batch_id, source_id, batch_date, received_at, schema_hash, row_count,
       (select count(*) from raw_records r where r.batch_id = b.batch_id), 'kept'
from raw_batches b anti join incoming using (source_id, batch_date)
"""


def _records_with_batch_sql(batch_id_expr: str) -> str:
    return f"""
with valid as (select *, {batch_id_expr} as batch_id from ({ADMIT_DELIVERIES_SQL}) where bad_records = 0)
select batch_id, valid.source_id, valid.batch_date, external_record_id, event_ts, customer_id,
       try_cast(amount::varchar as decimal(12,2)) as amount, status, payload
from valid join delivered_records using (delivery_id)
"""


STAMP_RECORDS_SQL = _records_with_batch_sql("delivery_id")
APPEND_RECORDS_SQL = _records_with_batch_sql(
    f"{_max_id_sql('batch_id', 'raw_records')} + rank() over (order by delivery_id)"
)

ALL_INCIDENTS_SQL = "select * from dq_incidents"

PUBLISHED_MARTS_SQL = f"""
with metrics as ({UPSERT_METRICS_SQL}), incidents as ({UPSERT_INCIDENTS_SQL})
select s.*,
       (select count(*) from metrics where source_id = s.source_id) as daily_rows,
       (select ifnull(sum(total_records), 0)::bigint from metrics where source_id = s.source_id) as daily_records,
       (select count(*) from incidents where source_id = s.source_id) as incident_rows,
       (select count(*) from incidents where source_id = s.source_id and severity = 'critical') as critical_rows
from ({source_status_sql("metrics", "incidents")}) s
"""
