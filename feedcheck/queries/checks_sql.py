"""DuckDB SQL equivalents of the `checks` queries with their default arguments.

Queries that parse JSON are omitted because DuckDB's parser accepts input that they reject.
"""

from feedcheck.queries.measures_sql import classified_metrics_sql

VALIDATE_THRESHOLDS_SQL = """
with levels as (
    select distinct profile_name, unnest(['global', 'warning', 'critical']) as level_name
    from threshold_profiles
), required as (
    select *, unnest(['completeness_rate_min', 'freshness_lag_minutes_max', 'duplicate_rate_max',
                      'null_rate_max', 'record_count_delta_abs_max']
                     || if(level_name = 'global', ['failed_jobs_count_max'], [])) as threshold_key
    from levels
), bad_values as (
    select profile_name, level_name, threshold_key,
           case when given.profile_name is null then 'missing'
                when limit_value is null or not isfinite(limit_value) then 'not_finite'
                when limit_value < 0
                     or (limit_value > 1 and contains(threshold_key, '_rate_'))
                     or (limit_value = 0 and contains(threshold_key, '_lag_')) then 'out_of_range'
           end as problem
    from required left join threshold_profiles given using (profile_name, level_name, threshold_key)
    where problem is not null
)
from bad_values
union all
select profile_name, 'critical', threshold_key, 'wrong_order'
from required
join threshold_profiles critical using (profile_name, level_name, threshold_key)
join threshold_profiles warning using (profile_name, threshold_key)
where critical.level_name = 'critical' and warning.level_name = 'warning'
  and profile_name not in (select profile_name from bad_values)
  and if(ends_with(threshold_key, '_min'),
         critical.limit_value > warning.limit_value, critical.limit_value < warning.limit_value)
"""

THRESHOLD_WHAT_IF_SQL = f"""
with valid as (
    from threshold_profiles anti join ({VALIDATE_THRESHOLDS_SQL}) using (profile_name)
), rules as (
    select distinct profile_name,
           unnest(['completeness_rate_min', 'freshness_lag_minutes_max', 'duplicate_rate_max', 'null_rate_max',
                   'record_count_delta_abs_max', 'schema_drift_flag', 'failed_jobs_count_max']) as threshold_key
    from valid
), limits as (
    select profile_name, regexp_replace(threshold_key, '(_abs)?_m(in|ax)$', '') as metric_name,
           max(case when threshold_key = 'schema_drift_flag' then 0
                    when level_name = 'warning' and threshold_key <> 'failed_jobs_count_max' then limit_value
               end) as warning,
           max(limit_value) filter (
               level_name = if(threshold_key = 'failed_jobs_count_max', 'global', 'critical')
           ) as critical
    from rules left join valid using (profile_name, threshold_key)
    group by all
), replayed as (
    select profile_name, metric_name, source_id,
           case when badness > sign * critical then 'critical'
                when badness > sign * warning then 'warning' end as verdict
    from limits left join ({classified_metrics_sql("dq_metrics")}) using (metric_name)
)
select profile_name, metric_name,
       count(*) filter (verdict = 'warning') as warnings,
       count(*) filter (verdict = 'critical') as criticals,
       count(distinct source_id) filter (verdict is not null) as affected_sources
from replayed
group by all
"""

AUDIT_ROW_CONSTRAINTS_SQL = """
with registry_cells as (
    from (select 'data_sources' as table_name, source_id as row_id, columns(*)::varchar from data_sources)
    unpivot include nulls (found_value for column_name in (columns(* exclude (table_name, row_id))))
    union all
    from (select 'source_updates' as table_name, update_id as row_id, columns(*)::varchar from source_updates)
    unpivot include nulls (found_value for column_name in (columns(* exclude (table_name, row_id))))
)
select table_name, row_id, column_name, if(found_value is null, 'not_null', 'positive') as check_name,
       found_value
from registry_cells
where found_value is null
   or (column_name in ('expected_daily_records', 'freshness_sla_minutes') and try_cast(found_value as int) <= 0)
union all
select 'raw_batches', batch_id, 'row_count', 'not_negative', row_count::varchar
from raw_batches where row_count < 0
union all
select 'deliveries', delivery_id, 'job_status', 'in_list', job_status
from deliveries where job_status not in ('success', 'failed')
union all
select 'ingestion_jobs', job_id, 'status', 'in_list', status
from ingestion_jobs where status not in ('success', 'failed')
union all
select 'dq_incidents', incident_id, 'severity', 'in_list', severity
from dq_incidents where severity not in ('warning', 'critical')
union all
select 'dq_incidents', incident_id, 'status', 'in_list', status
from dq_incidents where status not in ('open', 'acknowledged', 'resolved')
"""

_BATCH = "source_id || '|' || batch_date"

AUDIT_UNIQUE_KEYS_SQL = " union all ".join(
    f"""
select '{table}' as table_name, '{key_name}' as key_name, ({key_expr})::varchar as key_value,
       count(*) as copies, min({primary_key}) as first_row_id, max({primary_key}) as last_row_id
from {table}
where key_value is not null
group by all
having copies > 1
"""
    for table, primary_key, natural_key in (
        ("data_sources", "source_id", "source_name"),
        ("source_updates", "update_id", "source_name"),
        ("deliveries", "delivery_id", _BATCH),
        ("ingestion_jobs", "job_id", _BATCH),
        ("raw_batches", "batch_id", _BATCH),
        ("raw_records", "record_pk", None),
        ("dq_metrics", "metric_id", _BATCH),
        ("dq_incidents", "incident_id", f"{_BATCH} || '|' || metric_name"),
    )
    for key_name, key_expr in (("primary", primary_key), ("natural", natural_key))
    if key_expr
)

AUDIT_FOREIGN_KEYS_SQL = " union all ".join(
    f"""
select '{child}' as table_name, '{column}' as column_name, {column} as missing_id,
       '{parent}' as parent_table, count(*) as orphan_rows
from {child} anti join {parent} using ({column})
group by all
"""
    for child, column, parent in (
        ("ingestion_jobs", "source_id", "data_sources"),
        ("raw_batches", "source_id", "data_sources"),
        ("raw_records", "source_id", "data_sources"),
        ("dq_metrics", "source_id", "data_sources"),
        ("dq_incidents", "source_id", "data_sources"),
        ("deliveries", "source_id", "data_sources"),
        ("raw_batches", "job_id", "ingestion_jobs"),
        ("raw_records", "batch_id", "raw_batches"),
        ("delivered_records", "delivery_id", "deliveries"),
    )
)

RECONCILE_STORE_SQL = """
with stored as (
    select b.source_id, batch_date, count(distinct batch_id) as header_count,
           max(row_count) as row_count, count(record_pk) as record_count
    from raw_batches b left join raw_records using (batch_id)
    group by all
)
select source_id, batch_date,
       case when job_id is null then 'no_job'
            when header_count is null then 'no_header'
            when header_count > 1 then 'repeated_header'
            when batch_date >= date '2025-05-29' and record_count <> row_count then 'records_differ'
            when metric_id is null then 'no_metrics'
            when inserted_records <> row_count or total_records <> row_count then 'counts_differ'
       end as problem,
       inserted_records as job_records, ifnull(header_count, 0) as headers,
       ifnull(record_count, 0) as stored_records, total_records as measured_records
from ingestion_jobs
full join stored using (source_id, batch_date)
full join dq_metrics using (source_id, batch_date)
where problem is not null
"""
