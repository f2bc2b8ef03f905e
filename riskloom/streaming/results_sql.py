"""DuckDB SQL for the expected contents of each stream's table after all input has been processed."""

from riskloom.plans.common_sql import (
    ANSWER_LIST,
    DISTINCT_ANSWERS,
    FEATURE_LIST,
    HISTORY,
    LATEST_MODELS,
    DIAGNOSES_WITH_FEATURES,
    ALL_FEATURES_NULL,
    STORE,
    PREDICTION_COLUMNS,
    latest_per_patient,
    score_rows,
)
from riskloom.plans.materialization_sql import PUSH_DECODE_SQL
from riskloom.plans.monitoring_sql import PUSHED_METRICS_SQL
from riskloom.plans.prediction_sql import SCORED_REQUEST_CTES
from riskloom.plans.validation_sql import COLUMN_FINDINGS

DISTINCT_ANSWERS_SQL = (
    f"select row_no as first_row_no, {ANSWER_LIST}, copies from {DISTINCT_ANSWERS}"
)

RUNNING_QUALITY_SQL = f"""
select column_name, total_rows as rows_seen, missing_count, placeholder_count, invalid_count,
       actual_min, actual_max, invalid_count = 0 as passed
from {COLUMN_FINDINGS}"""

LATEST_FEATURES_SQL = f"select patient_id, write_id, event_timestamp, {FEATURE_LIST} from {latest_per_patient(HISTORY)}"

PUSHED_STORE_SQL = f"""
with offered as (from ({PUSH_DECODE_SQL}) union all by name from {STORE})
select patient_id, event_timestamp, {FEATURE_LIST}, push_id
from {latest_per_patient("offered", "event_timestamp desc, push_id desc, slot desc")}"""

TRAINING_EXAMPLES_SQL = f"select * from {DIAGNOSES_WITH_FEATURES}"

RESPONSES_SQL = f"""{SCORED_REQUEST_CTES},
lists as (
    select request_id, served_model, served_version, list(round(p, 4) order by slot) as probabilities,
           list((p >= 0.4)::int order by slot) as predictions
    from answers group by all)
select request_id, status, lists.* exclude (request_id) from statuses left join lists using (request_id)"""

CURRENT_RISKS_SQL = f"""
with asking as (from {latest_per_patient(HISTORY)}, {LATEST_MODELS} where served_model = 'diabetes_random_forest')
select patient_id, write_id, event_timestamp, served_version as model_version, {PREDICTION_COLUMNS}
from (select * replace (if({ALL_FEATURES_NULL}, null, p) as p) from {score_rows("asking")})"""

CURRENT_METRICS_SQL = f"""
with newest_pushes as (
    select first(push_id order by pushed_at desc, push_id desc) as push_id
    from metric_pushes group by job_name, site, coalesce(model_name, ''))
select job_name, site, model_name, metric_name, arg_max(metric_value, slot) as metric_value, push_id, pushed_at
from ({PUSHED_METRICS_SQL}) join newest_pushes using (push_id) group by all"""
