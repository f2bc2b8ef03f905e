"""DuckDB reference queries for the prediction jobs."""

from riskloom.plans.common_sql import (
    FEATURE_LIST,
    LATEST_MODELS,
    DIAGNOSES_WITH_FEATURES,
    ALL_FEATURES_NULL,
    STORE,
    PREDICTION_COLUMNS,
    safe_divide,
    score_rows,
)

_REQUEST_CTES = f"""
with asked as (
    select distinct request_id, received_at, patient_ids,
           coalesce(model_name, 'diabetes_random_forest') as asked_model,
           if(lower(coalesce(model_version, '')) in ('', 'latest'), 'latest', model_version) as asked_version
    from score_requests),
requests as (
    select asked.*, model_name as served_model, model_version::int as served_version, model_kind
    from asked left join model_versions on model_name = asked_model and asked_version in ('latest', model_version)
    qualify row_number() over (partition by request_id order by served_version desc) = 1),
entries as (
    select *, not {ALL_FEATURES_NULL} as has_features
    from (select request_id, served_model, served_version, unnest(patient_ids) as patient_id,
                 generate_subscripts(patient_ids, 1)::int as slot from requests)
    left join {STORE} using (patient_id)),
statuses as (
    select request_id, received_at,
           case when coalesce(len(patient_ids), 0) = 0 or list_count(patient_ids) < len(patient_ids) then 'invalid'
                when served_version is null then 'no_model'
                when request_id in (select request_id from entries where not has_features) then 'not_found'
                else 'ok' end as status
    from requests)"""

SCORED_REQUEST_CTES = f"""{_REQUEST_CTES},
answers as {score_rows("(from entries where request_id in (select request_id from statuses where status = 'ok'))")}"""

REQUEST_PREDICTIONS_SQL = f"""{SCORED_REQUEST_CTES}
select request_id, coalesce(slot, 0) as slot, status, patient_id, served_model, served_version, {PREDICTION_COLUMNS},
       if(status = 'ok', 0.4::double, null) as threshold
from statuses left join answers using (request_id)"""

FEATURE_LOOKUP_SQL = f"""{_REQUEST_CTES}
select request_id, slot, patient_id, has_features, event_timestamp as feature_timestamp, {FEATURE_LIST} from entries"""

MISSING_PATIENTS_SQL = f"""{_REQUEST_CTES}
select request_id, count(*)::int as requested_count,
       list(patient_id order by slot) filter (not has_features) as missing_ids,
       (count(*) - count(event_timestamp))::int as absent_count,
       (count(event_timestamp) filter (not has_features))::int as empty_count
from entries group by 1 having count(patient_id) = count(*) and not bool_and(has_features)"""

RESOLVED_VERSIONS_SQL = f"""{_REQUEST_CTES}
select asked_model, asked_version, count(*) as request_count,
       case when served_version is not null then 'resolved'
            when asked_model in (select model_name from model_versions) then 'unknown_version'
            else 'unknown_model' end as status,
       served_version as resolved_version, model_kind
from requests group by asked_model, asked_version, served_version, model_kind"""

PATIENT_PREDICTIONS_SQL = f"""
select patient_id, served_model as model_name, served_version as model_version, probability,
       0.4::double as threshold, prediction, risk_label
from (select *, {PREDICTION_COLUMNS} from {score_rows(f"(from {STORE}, {LATEST_MODELS} where not {ALL_FEATURES_NULL})")})"""

BACKTEST_SQL = f"""
with judged as (from {DIAGNOSES_WITH_FEATURES}, {LATEST_MODELS} where diabetes_012 is not null and not {ALL_FEATURES_NULL})
select served_model as model_name, strftime(event_timestamp, '%Y-%m') as diagnosis_month,
       served_version as model_version,
       count(*) filter (p >= 0.4 and diabetes_012 >= 1) as true_positives,
       count(*) filter (p >= 0.4 and diabetes_012 < 1) as false_positives,
       count(*) filter (p < 0.4 and diabetes_012 >= 1) as false_negatives,
       count(*) filter (p < 0.4 and diabetes_012 < 1) as true_negatives,
       {safe_divide("true_positives", "true_positives + false_negatives")} as recall_value,
       {safe_divide("true_positives", "true_positives + false_positives")} as precision_value
from {score_rows("judged")} group by 1, 2, 3"""
