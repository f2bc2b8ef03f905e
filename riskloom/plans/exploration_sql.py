"""DuckDB SQL queries for the expected output of the exploration jobs."""

from riskloom.plans.common_sql import (
    ANSWER_LIST,
    ANSWER_ROWS,
    DISTINCT_ANSWERS,
    ANSWER_SPEC_ROWS,
    unpivot,
)


def _unpivot_finite(table: str, columns: str) -> str:
    return f"(from {unpivot(table, columns)} where isfinite(v))"


_CONTINUOUS_VALUES = _unpivot_finite(ANSWER_ROWS, "bmi, menthlth, physhlth")
_DEDUPLICATED_VALUES = _unpivot_finite(DISTINCT_ANSWERS, "bmi, menthlth, physhlth, age")
_QUARTILES = "quantile_cont(v, 0.25) as q1, quantile_cont(v, 0.5) as q2, quantile_cont(v, 0.75) as q3"
_IQR_BOUNDS = f"{_QUARTILES}, q1 - 1.5 * (q3 - q1) as lower_bound, q3 + 1.5 * (q3 - q1) as upper_bound"
_FLAGS = "highbp, highchol, smoker, stroke, heartdiseaseorattack, physactivity, fruits, veggies, diffwalk"

BANDS = """case when bmi < 18.5 then 0 when bmi < 25 then 1 when bmi < 30 then 2 else 3 end as bmi_cat,
    case when age <= 4 then 0 when age <= 8 then 1 else 2 end as age_cat"""

COLUMN_PROFILE_SQL = f"""
select column_name, measurement_level, (select count(*) from survey_rows) as total_rows,
       count(v) as value_count, count(distinct v) as distinct_values, avg(v) as mean_value,
       stddev_samp(v) as std_value, min(v) as min_value, {_QUARTILES}, max(v) as max_value
from {ANSWER_SPEC_ROWS} left join {_unpivot_finite(ANSWER_ROWS, ANSWER_LIST)} using (column_name) group by 1, 2"""

_VALUE_COUNT_COLS = "diabetes_012, highbp, highchol, smoker, stroke, physactivity, fruits, veggies, genhlth, age, education"
VALUE_COUNTS_SQL = f"""
select column_name, v + 0 as answer_value, count(*) as row_count,
       count(*) / sum(count(*)) over (partition by column_name) as share
from {unpivot(ANSWER_ROWS, _VALUE_COUNT_COLS + ", income")} where v is not null group by 1, 2"""

HISTOGRAMS_SQL = f"""
with numbers as {_CONTINUOUS_VALUES},
spans as (
    select column_name, if(min(v) = max(v), 0.5, 0) as margin, min(v) - margin as lo, max(v) + margin as hi
    from numbers group by 1),
binned as (
    select column_name, least(29, floor((v - lo) * 30 / (hi - lo))) as bin_no, v
    from numbers join spans using (column_name))
select column_name, bin_no::int as bin_no, lo + bin_no * (hi - lo) / 30 as bin_start,
       lo + (bin_no + 1) * (hi - lo) / 30 as bin_end, count(v) as row_count
from (select *, unnest(range(30)) as bin_no from spans) left join binned using (column_name, bin_no)
group by all"""

DENSITY_CURVES_SQL = f"""
with numbers as (
    select column_name, diabetes_012::int as target_class, v
    from {_unpivot_finite(ANSWER_ROWS, "bmi, menthlth, physhlth, genhlth, age, education, income")}
    where diabetes_012 in (0, 1, 2)),
curves as (
    select column_name, target_class, stddev_samp(v) * pow(count(*), -0.2) as h,
           min(v) - 3 * h as lo, max(v) + 3 * h as hi
    from numbers group by 1, 2 having min(v) < max(v)),
points as (select curves.*, point_no, lo + point_no * (hi - lo) / 199 as x from curves, range(200) t(point_no)),
densities as (
    select column_name, target_class, point_no, x, h, avg(exp(-pow((x - v) / h, 2) / 2)) / (h * sqrt(2 * pi())) as d
    from points join numbers using (column_name, target_class) group by 1, 2, 3, 4, 5),
limits as (select column_name, quantile_cont(v, 0.99) as axis_limit from {_CONTINUOUS_VALUES} group by 1)
select column_name, target_class, point_no::int as point_no, x, if(d < 1e-12, 0, d) as density,
       h as bandwidth, axis_limit
from densities left join limits using (column_name)"""

RATE_BY_FLAG_SQL = f"""
select column_name as feature,
       count(*) filter (v = 1) as yes_rows, avg(if(diabetes_012 = 2, 100, 0)) filter (v = 1) as yes_percent,
       count(*) filter (v = 0) as no_rows, avg(if(diabetes_012 = 2, 100, 0)) filter (v = 0) as no_percent
from (select unnest({_FLAGS.split(", ")}) as column_name) left join {unpivot(ANSWER_ROWS, _FLAGS)} using (column_name)
group by 1"""

CORRELATION_MATRIX_SQL = f"""
with numbers as {_unpivot_finite(ANSWER_ROWS, ANSWER_LIST)},
pairs as (
    select a.column_name as column_a, b.column_name as column_b, count(*) as n,
           if(min(a.v) < max(a.v) and min(b.v) < max(b.v), corr(a.v, b.v), null) as correlation
    from numbers a join numbers b using (row_no) group by 1, 2)
select column_a, column_b, coalesce(n, 0) as pair_rows, correlation
from (select a.column_name as column_a, b.column_name as column_b from {ANSWER_SPEC_ROWS} a, {ANSWER_SPEC_ROWS} b)
left join pairs using (column_a, column_b)"""

TARGET_CORRELATIONS_SQL = f"""
select column_a as column_name, correlation,
       (row_number() over (order by correlation desc nulls last, column_a))::int as rank_no
from ({CORRELATION_MATRIX_SQL}) where column_b = 'diabetes_012'"""

BOX_PLOTS_SQL = f"""
with numbers as (
    select 'raw' as stage, column_name, v from {_CONTINUOUS_VALUES}
    union all select 'deduplicated', column_name, v from {_DEDUPLICATED_VALUES}),
boxes as (
    select stage, column_name, q1, q2, q3, least(q1, min(v) filter (v >= lower_bound)) as whisker_low,
           greatest(q3, max(v) filter (v <= upper_bound)) as whisker_high
    from numbers join (select stage, column_name, {_IQR_BOUNDS} from numbers group by 1, 2) using (stage, column_name)
    group by 1, 2, 3, 4, 5)
select boxes.*, count(*) filter (v < whisker_low) as low_fliers, count(*) filter (v > whisker_high) as high_fliers
from boxes join numbers using (stage, column_name) group by all"""

_VALUES_WITH_BOUNDS = f"""(
    with numbers as {_DEDUPLICATED_VALUES}
    from numbers join (select column_name, {_IQR_BOUNDS} from numbers group by 1) using (column_name))"""

OUTLIER_COUNTS_SQL = f"""
select column_name, count(v) as value_count, lower_bound, upper_bound,
       count(*) filter (v < lower_bound or v > upper_bound) as outlier_count
from (select unnest(['bmi', 'age', 'menthlth', 'physhlth']) as column_name) left join {_VALUES_WITH_BOUNDS} using (column_name)
group by all"""

OUTLIER_ROWS_SQL = f"""
select row_no, column_name, v as answer_value, if(v < lower_bound, 'low', 'high') as side,
       if(v < lower_bound, lower_bound, upper_bound) as crossed_bound
from {_VALUES_WITH_BOUNDS} where v < lower_bound or v > upper_bound"""

BANDS_BY_CLASS_SQL = f"""
select column_name as band_name, v as band, count(*) filter (diabetes_012 = 0) as class_0,
       count(*) filter (diabetes_012 = 1) as class_1, count(*) filter (diabetes_012 = 2) as class_2,
       count(*) as band_rows
from {unpivot(f"(select diabetes_012, {BANDS} from {DISTINCT_ANSWERS})", "bmi_cat, age_cat")} group by all"""
