"""DuckDB SQL equivalents of the queries in `runs`, using their default arguments."""

from feedcheck.queries.history_sql import RECOVERED_INCIDENTS_SQL
from feedcheck.queries.measures_sql import (
    ADMIT_DELIVERIES_SQL,
    QUALITY_METRICS_SQL,
    incidents_sql,
    metrics_sql,
)
from feedcheck.queries.merges_sql import (
    RUN_TIMESTAMP_SQL,
    STORED_ACCEPTED_METRICS_SQL,
    merged_incidents_sql,
)
from feedcheck.queries.reports_sql import MART_SOURCE_STATUS_SQL, source_status_sql

_IN_PERIOD = "batch_date between date '2025-06-01' and date '2025-06-30'"


def _build_load_ctes(condition: str) -> str:
    return f"""
with loaded as (from ({STORED_ACCEPTED_METRICS_SQL}) where {condition}),
breaches as ({incidents_sql("loaded")})
"""


BACKFILL_COUNTS_SQL = f"""{_build_load_ctes(_IN_PERIOD)}
select count(*) as jobs, ifnull(sum(total_records), 0)::bigint as records, count(*) as metrics,
       (select count(*) from breaches) as incidents
from loaded
"""

CONSTRAINED_VERDICTS_SQL = f"""
with refusals as (
    select delivery_id, source_id, batch_date, received_at, job_status, total_records,
           case when verdict not in ('accepted', 'superseded') then verdict
                when job_status not in ('success', 'failed') then 'bad_status'
                when record_count_delta >= 1e5 or freshness_lag_minutes >= 1e8 then 'overflow' end as refusal
    from deliveries natural join ({ADMIT_DELIVERIES_SQL}) natural left join ({QUALITY_METRICS_SQL})
    where {_IN_PERIOD}
), judged as (
    select *, coalesce(refusal, if(row_number() over (
        partition by source_id, batch_date, refusal order by received_at desc, delivery_id desc
    ) = 1, 'loaded', 'superseded')) as verdict
    from refusals
), loaded as (
    select source_id, batch_date, job_status as new_status, total_records as new_records
    from judged where verdict = 'loaded'
), earlier as (
    select h.source_id, h.batch_date, count(*) as old_records from raw_batches h join raw_records using (batch_id)
    group by all
)
select delivery_id, source_id, batch_date, verdict, coalesce(new_status, status) as stored_status,
       coalesce(new_records, old_records, 0) as stored_records
from judged left join loaded using (source_id, batch_date) left join earlier using (source_id, batch_date)
left join ingestion_jobs using (source_id, batch_date)
"""

STRICT_BACKFILL_SQL = f"""
with batches as (
    select source_id, batch_date, delivery_id, total_records, (bad_records > 0)::int as invalid
    from ({ADMIT_DELIVERIES_SQL}) natural join deliveries natural join data_sources
    where is_active and {_IN_PERIOD}
    qualify row_number() over (partition by source_id, batch_date order by received_at desc, delivery_id desc) = 1
), progress as (
    select *, sum(invalid) over (order by batch_date, source_id) as invalid_so_far from batches
)
select source_id, batch_date, delivery_id,
       case invalid_so_far when 0 then 'stored' when invalid then 'refused' else 'not_reached' end as outcome,
       if(invalid_so_far = 0, total_records, 0) as stored_records, invalid_so_far = 0 as measured
from progress
"""

STATUS_AFTER_RESET_SQL = _build_load_ctes(_IN_PERIOD) + source_status_sql(
    "loaded", "breaches"
)

NIGHTLY_CHANGES_SQL = f"""{_build_load_ctes("batch_date = date '2025-06-05'")},
metrics_after as (from loaded union all by name from dq_metrics anti join loaded using (source_id, batch_date)),
incidents_after as ({merged_incidents_sql("select *, null as new_id from breaches")})
select source_id, source_id in (select source_id from loaded) as loaded,
       earlier.status as status_before, later.status as status_after,
       earlier.open_incidents as open_before, later.open_incidents as open_after
from ({MART_SOURCE_STATUS_SQL}) earlier
join ({source_status_sql("metrics_after", "incidents_after")}) later using (source_id)
"""

ROWS_AFTER_RESUME_SQL = f"""{_build_load_ctes(_IN_PERIOD)}
select source_id, batch_date, 1::bigint as jobs, 1::bigint as headers, total_records as records,
       1::bigint as metric_rows, count(metric_name) as incidents
from loaded left join breaches using (source_id, batch_date)
group by all
"""

_REPAIRABLE_HEADERS = """(
    select newest.*, status as job_status
    from (
        from raw_batches anti join dq_metrics using (source_id, batch_date)
        qualify batch_id = max(batch_id) over (partition by source_id, batch_date)
    ) newest
    join ingestion_jobs using (job_id)
    where row_count = (select count(*) from raw_records r where r.batch_id = newest.batch_id)
)"""

REPAIRED_METRICS_SQL = f"""
select * exclude (batch_id) from ({metrics_sql(_REPAIRABLE_HEADERS, "raw_records", "batch_id")})
"""

NEWLY_RESOLVED_SQL = f"""
select * replace ('resolved' as status, {RUN_TIMESTAMP_SQL} as resolved_at)
from dq_incidents
where incident_id in (select incident_id from ({RECOVERED_INCIDENTS_SQL}) where clean_batches >= 7)
"""

UNEXPIRED_RECORDS_SQL = """
select batch_id, count(*) as stored_records
from raw_records r left join raw_batches h using (batch_id)
group by all
having coalesce(max(h.batch_date), max(r.created_at)::date) >= date '2025-05-29'
"""
