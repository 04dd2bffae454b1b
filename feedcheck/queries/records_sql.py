"""DuckDB SQL equivalents of the exact (non-approximate) queries in `records`."""

_CONTENT_COLUMNS = "(event_ts, customer_id, if(isnan(amount), null, amount), status)"

MISSING_FIELD_PROFILE_SQL = """
with cells as (
    select delivery_id,
           unnest(['external_record_id', 'event_ts', 'customer_id', 'amount', 'status']) as column_name,
           unnest([external_record_id, epoch_us(event_ts)::varchar, customer_id,
                   if(isnan(amount), null, amount)::varchar, status]) as cell
    from delivered_records
)
select delivery_id, column_name, count(*) as total_records, count(*) - count(cell) as missing_values,
       missing_values / total_records as missing_rate,
       count(*) filter (regexp_full_match(cell, ' *')) as blank_values
from cells
group by delivery_id, column_name
"""

LATE_EVENT_PROFILE_SQL = """
select source_id, (batch_date - timezone('UTC', event_ts)::date)::int as days_late, count(*) as records,
       records / sum(records) over (partition by source_id) as share,
       sum(records) over (partition by source_id order by days_late)
           / sum(records) over (partition by source_id) as cumulative_share
from delivered_records
where event_ts is not null
group by source_id, days_late
"""

DUPLICATE_ID_REPORT_SQL = f"""
select delivery_id, external_record_id, count(*) as copies, count(distinct {_CONTENT_COLUMNS}) as variants,
       min(event_ts) as first_event_ts, max(event_ts) as last_event_ts
from delivered_records
where external_record_id is not null
group by all
having copies > 1
"""

RESENT_RECORDS_SQL = """
with sent as (
    select source_id, batch_date, external_record_id as id,
           min(batch_date) over (partition by source_id, external_record_id) as origin
    from delivered_records
)
select source_id, batch_date, count(distinct id) as distinct_ids,
       count(distinct id) filter (origin < batch_date) as resent_ids,
       min(origin) filter (origin < batch_date and id is not null) as oldest_origin
from sent
group by all
"""

REDELIVERY_DIFF_SQL = f"""
with pairs as (
    select delivery_id,
           lag(delivery_id) over (partition by source_id, batch_date order by received_at, delivery_id)
               as previous_delivery_id,
           source_id, batch_date
    from deliveries
    qualify previous_delivery_id is not null
), contents as (
    select delivery_id as owner, external_record_id as id, list_sort(list(distinct {_CONTENT_COLUMNS})) as content
    from delivered_records
    where external_record_id is not null
    group by all
), compared as (
    from (select delivery_id, id, content as later from pairs join contents on owner = delivery_id)
    full join (select delivery_id, id, content as earlier from pairs join contents on owner = previous_delivery_id)
    using (delivery_id, id)
)
select pairs.*,
       count(later) filter (earlier is null) as added_ids,
       count(earlier) filter (later is null) as removed_ids,
       count(later) filter (earlier is not null and earlier is distinct from later) as changed_ids,
       count(later) filter (earlier is not distinct from later) as same_ids
from pairs left join compared using (delivery_id)
group by all
"""

STATUS_MIX_SHIFT_SQL = """
with counts as (
    select source_id, batch_date, status, count(*) as n, unnest(range(8))::int as days_later
    from delivered_records
    group by source_id, batch_date, status
), compared as (
    select source_id, batch_date + days_later as batch_date, status,
           sum(if(days_later = 0, n, 0)) as now, sum(if(days_later > 0, n, 0)) as before
    from counts
    group by 1, 2, 3
), sized as (
    select *, sum(now) over batch as size, sum(before) over batch as baseline
    from compared
    window batch as (partition by source_id, batch_date)
)
select source_id, batch_date, size::bigint as records, baseline::bigint as baseline_records,
       kahan_sum(abs(now / size - before / nullif(baseline, 0))) / 2 as mix_distance,
       count(*) filter (before = 0) as new_statuses
from sized
where size > 0
group by all
"""

AMOUNT_DISTRIBUTION_SHIFT_SQL = """
with finite as (
    select source_id, batch_date as day, amount from delivered_records where isfinite(amount)
), pairs as (
    select source_id, day as batch_date, lag(day) over history as previous_date,
           count(*) as amounts, lag(count(*)) over history as previous_amounts
    from finite
    group by source_id, day
    window history as (partition by source_id order by day)
    qualify previous_date is not null
), gaps as (
    select * exclude (day, amount),
           sum((day = batch_date)::int) over up_to_amount / amounts
               - sum((day = previous_date)::int) over up_to_amount / previous_amounts as gap
    from (select *, unnest([batch_date, previous_date]) as day from pairs) join finite using (source_id, day)
    window up_to_amount as (partition by source_id, batch_date order by amount)
)
select * exclude (gap), max(abs(gap)) as max_gap from gaps group by all
"""
