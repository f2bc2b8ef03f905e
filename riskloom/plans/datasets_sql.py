"""DuckDB reference queries for the dataset jobs with deterministic results."""

from riskloom.diabetes import FEATURES
from riskloom.plans.common_sql import FEATURE_LIST, unpivot, safe_divide, nan_to_null

MODEL_INPUTS_SQL = f"""
with categories as (
    select column_name, v
    from (select distinct column_name, v from {unpivot("training_rows", "bmi_cat, age_cat")} where v is not null)
    qualify v > min(v) over (partition by column_name)),
indicators as (
    select coalesce(list(column_name || '_' || v order by column_name desc, v), []) as names from categories),
targets as (select count(distinct diabetes_012) as classes from training_rows where isfinite(diabetes_012))
select patient_id, if(classes > 2, (diabetes_012 >= 1)::double, diabetes_012) as target,
       [{FEATURE_LIST}] || [list_contains(own, name)::double for name in names] as inputs,
       [name for name in names if list_contains(own, name)] as set_indicators
from (select *, ['bmi_cat_' || bmi_cat, 'age_cat_' || age_cat] as own from {nan_to_null("training_rows", FEATURES)}),
     indicators, targets
where isfinite(diabetes_012)"""

STANDARDIZED_FEATURES_SQL = f"""
with numbers as (
    select patient_id, if(patient_id % 5 = 0, 'test', 'train') as data_split, column_name,
           if(isfinite(v), v, null) as x
    from {unpivot("training_rows", FEATURE_LIST)}),
scales as (
    select column_name, avg(x) as centre, if(min(x) = max(x), 1, stddev_pop(x)) as spread
    from numbers where data_split = 'train' group by 1)
select patient_id, data_split,
       {", ".join(f"max((x - centre) / spread) filter (column_name = '{name}') as {name}" for name in FEATURES)}
from numbers left join scales using (column_name) group by all"""

_CLASS_SIZES = f"""
with examples as (
    select (diabetes_012 >= 1)::int as true_class, patient_id from training_rows
    where list_bool_and([coalesce(isfinite(v), false) for v in [diabetes_012, {FEATURE_LIST}]])),
sizes as (
    select true_class, count(patient_id) as usable, round(usable / 5)::bigint as test, usable - test as train
    from (values (0), (1)) t(true_class) left join examples using (true_class) group by 1)"""

CLASS_BALANCE_SQL = f"""{_CLASS_SIZES},
stages as (select *, if(train < 6, train, greatest(train, max(train) over () // 2)) as oversampled from sizes)
select column_name as stage, true_class, v as row_count,
       v / nullif(sum(v) over same_stage, 0) as share, sum(v) over same_stage / nullif(2 * v, 0) as balanced_weight
from {unpivot("stages", "usable, test, train, oversampled")} window same_stage as (partition by column_name)"""

MAJORITY_BASELINE_SQL = f"""{_CLASS_SIZES},
totals as (select sum(train)::bigint as train_rows, sum(test)::bigint as test_rows from sizes)
select totals.*, true_class as predicted_class, {safe_divide("test", "test_rows")} as accuracy,
       (true_class = 1 and test > 0)::double as recall_class_1,
       {safe_divide("2 * test", "test + test_rows")} / if(test < test_rows, 2, 1) as f1_macro
from sizes, totals order by train desc, true_class limit 1"""
