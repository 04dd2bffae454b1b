"""DuckDB SQL equivalents of the `learning` queries with their default arguments, where expressible in SQL."""

from feedcheck.queries.measures_sql import classified_metrics_sql

_TRAINING_ROWS = """(
    from dq_metrics
    where batch_date < date '2025-05-08' and failed_jobs_count = 0 and freshness_lag_minutes <> 99999
)"""
_HOLDOUT_ROWS = "(from dq_metrics where batch_date >= date '2025-05-08')"

LEARNED_THRESHOLDS_SQL = f"""
with learned as (
    select source_id, metric_name, sign, count(*) as training_batches,
           list(badness order by badness)[(19 * count(*) + 19) // 20] as warning,
           list(badness order by badness)[(99 * count(*) + 99) // 100] as critical
    from ({classified_metrics_sql(_TRAINING_ROWS)})
    where rule_number <= 5
    group by all
)
select source_id, metric_name, training_batches, sign * warning as warning_limit,
       sign * critical as critical_limit, count(badness) as later_batches,
       count(*) filter (badness > warning and badness <= critical) as later_warnings,
       count(*) filter (badness > critical) as later_criticals
from learned left join ({classified_metrics_sql(_HOLDOUT_ROWS)}) using (source_id, metric_name, sign)
group by all
"""
