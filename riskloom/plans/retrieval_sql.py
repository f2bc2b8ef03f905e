"""DuckDB reference queries for the retrieval jobs."""

from riskloom.plans.common_sql import (
    HISTORY,
    DIAGNOSES_WITH_FEATURES,
    ALL_FEATURES_NULL,
)

POINT_IN_TIME_SET_SQL = f"select * from {DIAGNOSES_WITH_FEATURES}"

COVERAGE_SQL = f"""
with outcomes as (
    select d.patient_id, coalesce(strftime(d.event_timestamp, '%Y-%m'), 'unknown') as diagnosis_month,
           (epoch_us(d.event_timestamp) - epoch_us(h.event_timestamp)) / 86400e6 as age_days,
           case when d.patient_id is null or d.event_timestamp is null then 'incomplete'
                when d.patient_id not in (select patient_id from feature_history) then 'unknown_patient'
                when write_id is null then 'too_early'
                when h.event_timestamp < d.event_timestamp - interval 3650 day then 'expired'
                when {ALL_FEATURES_NULL} then 'empty'
                else 'matched' end as outcome
    from diagnoses d
    left join {HISTORY} h on h.patient_id = d.patient_id and h.event_timestamp <= d.event_timestamp
    qualify row_number() over (partition by diagnosis_id order by h.event_timestamp desc, write_id desc) = 1)
select diagnosis_month, outcome, count(*) as diagnosis_count, count(distinct patient_id) as patient_count,
       avg(age_days) as mean_age_days, max(age_days) as max_age_days
from outcomes group by all"""

SNAPSHOTS_SQL = f"""
with wanted as (
    select distinct patient_id, make_timestamp(2024, month_no, 1, 0, 0, 0) as as_of
    from feature_history, (values (1), (4), (7), (10)) t(month_no))
select w.*, event_timestamp as feature_timestamp, bmi, genhlth, healthriskscore
from wanted w left join {HISTORY} h
    on h.patient_id = w.patient_id and event_timestamp between as_of - interval 3650 day and as_of
qualify row_number() over (partition by w.patient_id, as_of order by event_timestamp desc, write_id desc) = 1"""

PATIENT_LIST_SQL = """
select (row_number() over (order by patient_id))::int as list_no, patient_id, count(*) over () as total_patients
from (select distinct patient_id from feature_history) qualify list_no <= 50"""
