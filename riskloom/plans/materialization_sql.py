"""DuckDB SQL queries for the expected output of the online store jobs."""

from riskloom.diabetes import FEATURES
from riskloom.plans.common_sql import (
    FEATURE_LIST,
    HISTORY,
    LATEST_MODELS,
    ALL_FEATURES_NULL,
    SERVABLE_ROWS,
    STORE,
    PREDICTION_COLUMNS,
    latest_per_patient,
    score_rows,
)

FULL_REFRESH_SQL = (
    f"select patient_id, write_id, event_timestamp, {FEATURE_LIST} from {SERVABLE_ROWS}"
)

INCREMENTAL_LOADS_SQL = f"""
with loads(after, loaded_at) as (values
    (timestamp '2024-07-01', timestamp '2024-09-01'),
    (timestamp '2024-09-01', timestamp '2024-11-01'),
    (timestamp '2024-11-01', timestamp '2025-01-01')),
offered as (
    from {HISTORY}, loads where written_at <= loaded_at and event_timestamp > after and event_timestamp <= loaded_at
    union all by name from {STORE})
select patient_id, event_timestamp, {FEATURE_LIST}, loaded_at from {latest_per_patient("offered")}"""

PUSH_ONLINE_SQL = f"""
with offered as (
    select * replace (date_trunc('second', event_timestamp) as event_timestamp) from {HISTORY}
    union all by name from {STORE})
select patient_id, event_timestamp, {FEATURE_LIST},
       case when patient_id not in (select patient_id from online_store) then 'inserted'
            when write_id is not null then 'updated' else 'kept' end as action
from {latest_per_patient("offered")}"""

VERIFY_STORE_SQL = f"""
with store as (select *, {ALL_FEATURES_NULL} as is_empty from {SERVABLE_ROWS}),
model as (from {LATEST_MODELS} where served_model = 'diabetes_random_forest'),
answer as (select {PREDICTION_COLUMNS} from {score_rows("(from store, model where patient_id = 1 and not is_empty)")})
select count(*) as stored_patients, count(*) filter (is_empty) as empty_patients,
       max(event_timestamp) filter (patient_id = 1) as sample_timestamp,
       (select served_version from model) as model_version,
       case when count(*) filter (patient_id = 1 and not is_empty) = 0 then 'no_features'
            when not exists (from model) then 'no_model' else 'ok' end as status,
       (select probability from answer) as probability, (select risk_label from answer) as risk_label
from store"""

STORE_AUDIT_SQL = f"""
with compared as (
    select patient_id, s.event_timestamp as stored_timestamp, d.event_timestamp as due_timestamp, is_empty,
           {" + ".join(f"(s.{name} is distinct from d.{name})::int" for name in FEATURES)} as unequal
    from (select *, {ALL_FEATURES_NULL} as is_empty from {STORE}) s full join {SERVABLE_ROWS} d using (patient_id))
select patient_id,
       case when stored_timestamp is null then 'missing' when is_empty then 'empty'
            when due_timestamp is null then 'orphan' when stored_timestamp < due_timestamp then 'stale'
            when stored_timestamp > due_timestamp then 'ahead' when unequal > 0 then 'differs' end as finding,
       stored_timestamp, due_timestamp,
       if(stored_timestamp is null or due_timestamp is null, null, unequal) as differing_features
from compared where finding is not null"""

_INTEGER_TYPES = ["NULL", "BIGINT", "UBIGINT"]
_LIST_TYPES = {
    "patient_id": _INTEGER_TYPES,
    "event_timestamp": ["NULL", "VARCHAR"],
    **dict.fromkeys(FEATURES, [*_INTEGER_TYPES, "DOUBLE"]),
}
_LIST_CHECKS = ", ".join(
    f"json_type(doc, '$.df.{name}') = 'ARRAY' and json_array_length(doc, '$.df.{name}') = entries "
    f"and list_has_all({allowed_types}, json_type(doc, '$.df.{name}[*]'))"
    for name, allowed_types in _LIST_TYPES.items()
)

# DuckDB accepts NaN, Infinity and trailing commas as valid JSON, so reject them explicitly.
_IS_STRICT_JSON = r"""json_valid(payload)
    and not regexp_matches(regexp_replace(payload, '"(\\.|[^"\\])*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]')"""

PUSH_DECODE_SQL = f"""
with documents as materialized (
    select distinct push_id, if({_IS_STRICT_JSON}, payload, null) as doc,
           json_array_length(doc, '$.df.patient_id')::int as entries
    from feature_pushes),
lists as materialized (
    select push_id, entries,
           {", ".join(f"json_extract_string(doc, '$.df.{name}[*]') as {name}" for name in _LIST_TYPES)},
           [json_extract_string(doc, '$.feature_view_name') = 'diabetes_features', {_LIST_CHECKS}] as checks
    from documents),
listed as (
    select push_id, unnest(range(1, entries + 1))::int as slot,
           {", ".join(f"unnest({name}) as {name}" for name in _LIST_TYPES)}
    from lists where list_bool_and(checks) and list_count(checks) = len(checks))
select push_id, slot, patient_id::bigint as patient_id, try_cast(event_timestamp as timestamp) as event_timestamp,
       {", ".join(f"{name}::float as {name}" for name in FEATURES)}
from listed
where patient_id is not null
  and strftime(try_cast(listed.event_timestamp as timestamp), '%Y-%m-%dT%H:%M:%S') = listed.event_timestamp"""
