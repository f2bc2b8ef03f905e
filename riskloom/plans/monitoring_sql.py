"""DuckDB SQL queries for the expected output of the monitoring jobs."""

from riskloom.plans.common_sql import DECIMAL_PATTERN, NOW
from riskloom.plans.prediction_sql import SCORED_REQUEST_CTES

_SAMPLES = """(
    select * replace (coalesce(model_name, '') as model_name) from metric_samples where not isnan(metric_value))"""


def _latest_samples_sql(metric_name: str, lookback: str, value_expr: str) -> str:
    return f"""
    select job_name, site, model_name, sampled_at, {value_expr} from {_SAMPLES}
    where metric_name = '{metric_name}' and sampled_at > {NOW} - interval {lookback} and sampled_at <= {NOW}
    qualify 1 = row_number() over (
        partition by job_name, site, model_name order by sampled_at desc, metric_value desc)"""


PUSHED_METRICS_SQL = f"""
select push_id, slot, pushed_at, job_name, site, coalesce(model_name, '') as model_name,
       entry.metric_name as metric_name, try_cast(trim(entry.value_text, ' ') as double) as metric_value
from (select *, unnest(metrics) as entry, generate_subscripts(metrics, 1)::int as slot
      from (select distinct * from metric_pushes))
where entry.metric_name is not null
  and regexp_full_match(trim(entry.value_text, ' '), '(?i){DECIMAL_PATTERN}|[+-]?(nan|inf|infinity)')"""

SCRAPED_HISTORY_SQL = f"""
with held as (
    select push_id, time_bucket(interval 5 second, pushed_at + interval 4999999 microsecond) as first_scrape,
           time_bucket(interval 5 second, least({NOW}, lead(pushed_at) over pushes - interval 1 microsecond))
               as last_scrape
    from (select distinct * from metric_pushes)
    window pushes as (partition by job_name, site, coalesce(model_name, '') order by pushed_at, push_id))
select push_id, metric_name, job_name, site, model_name, arg_max(metric_value, slot) as metric_value,
       first_scrape, last_scrape, date_diff('second', first_scrape, last_scrape) // 5 + 1 as scrape_count
from ({PUSHED_METRICS_SQL}) join held using (push_id) where first_scrape <= last_scrape group by all"""

JOB_DURATIONS_SQL = _latest_samples_sql(
    "job_duration_seconds", "24 hour", "metric_value as duration_seconds"
)

LAST_SUCCESSES_SQL = _latest_samples_sql(
    "job_last_success_timestamp", "7 day", "metric_value * 1000 as last_success_ms"
)

DASHBOARD_SERIES_SQL = f"""
select metric_name, job_name, site, model_name, point_time,
       first(metric_value order by sampled_at desc, metric_value desc) as metric_value
from generate_series({NOW} - interval 6 hour, {NOW}, interval 1 minute) axis(point_time)
join {_SAMPLES} on sampled_at > point_time - interval 5 minute and sampled_at <= point_time
group by all"""

DAILY_INFERENCE_SQL = f"""{SCORED_REQUEST_CTES}
select received_at::date as request_date, count(distinct request_id) as request_count,
       count(distinct request_id) filter (status != 'ok') as failed_count, count(p) as infer_rows,
       count(*) filter (p >= 0.4) as at_risk_rows, at_risk_rows / nullif(infer_rows, 0) as at_risk_rate
from statuses left join answers using (request_id) group by 1"""
