"""DuckDB SQL equivalents of the queries in `streams` after all input has been processed."""

from feedcheck.queries.measures_sql import (
    ACCEPTED_METRICS_SQL,
    BACKFILL_GRID_SQL,
    BUILD_INCIDENTS_SQL,
    METRIC_COLUMNS_SQL,
)
from feedcheck.queries.merges_sql import merged_incidents_sql
from feedcheck.queries.reports_sql import (
    MART_SOURCE_STATUS_SQL,
    OPEN_INCIDENT_COUNTS_SQL,
)

LOADED_METRICS_SQL = f"""
select source_id, batch_date, delivery_id, {METRIC_COLUMNS_SQL}, total_records from ({ACCEPTED_METRICS_SQL})
"""

REEVALUATED_INCIDENTS_SQL = f"""
select * exclude (incident_id, details, outcome)
from ({merged_incidents_sql(f"select *, null as new_id from ({BUILD_INCIDENTS_SQL})")})
"""

RECORD_METRICS_SQL = """
select delivery_id, count(*) as total_records,
       3 * total_records - count(external_record_id) - count(event_ts) - count(customer_id) as missing_critical,
       missing_critical + 2 * total_records - count(*) filter (not isnan(amount)) - count(status)
           as missing_measured,
       1 - missing_critical / (3 * total_records) as completeness_rate,
       missing_measured / (5 * total_records) as null_rate
from delivered_records
group by delivery_id
"""

EVENT_HOURS_SQL = """
select source_id, timezone('UTC', date_trunc('hour', timezone('UTC', event_ts))) as window_start,
       count(*) as records, records - count(external_record_id) as missing_ids,
       records - count(customer_id) as missing_customers,
       records - count(*) filter (not isnan(amount)) as missing_amounts
from delivered_records
where event_ts is not null
group by source_id, window_start
"""

DELIVERY_FRESHNESS_SQL = """
select delivery_id, newest as newest_event_ts,
       printf('%.2f', greatest(0, coalesce((epoch_us(received_at) - epoch_us(newest)) / 1e6 / 60, 99999))
           )::double as freshness_lag_minutes,
       case when freshness_lag_minutes > 720 then 'critical'
            when freshness_lag_minutes > 180 then 'warning' end as severity
from deliveries
left join (select delivery_id, max(event_ts) as newest from delivered_records group by all) using (delivery_id)
"""

DUPLICATE_IDS_SQL = """
select delivery_id, count(*) as total_records,
       count(external_record_id) - count(distinct external_record_id) as repeats,
       repeats / total_records as duplicate_rate
from delivered_records
group by delivery_id
"""

HEALTH_BOARD_SQL = f"""
select source_id, last_batch_date, schema_drift_flag, health.open_incidents,
       ifnull(critical_incidents, 0) as critical_incidents, status
from ({MART_SOURCE_STATUS_SQL}) health left join ({OPEN_INCIDENT_COUNTS_SQL}) using (source_id)
"""

DELIVERY_GAPS_SQL = f"""
with progress as (
    select *, sum(attempts) over (partition by source_id order by batch_date) as attempts_so_far
    from ({BACKFILL_GRID_SQL})
)
select source_id, min(batch_date) as gap_start, max(batch_date) as gap_end, count(*) as missing_days,
       gap_end = date '2025-06-30' as ongoing
from progress
where attempts = 0
group by source_id, attempts_so_far
"""
