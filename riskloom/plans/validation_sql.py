"""DuckDB reference queries for the validation jobs."""

from riskloom.plans.common_sql import (
    ANSWER_LIST,
    ANSWER_ROWS,
    DISTINCT_ANSWERS,
    ANSWER_SPEC_ROWS,
    unpivot,
    safe_divide,
)

COLUMN_FINDINGS = f"""(
    select column_name, lower_limit, upper_limit, count(row_no) as total_rows,
           count(row_no) - count(v) as missing_count,
           count(*) filter (column_name = 'bmi' and v = 0) as placeholder_count,
           count(row_no) - count(*) filter (v between lower_limit and upper_limit) as invalid_count,
           min(v) as actual_min, max(v) as actual_max
    from {ANSWER_SPEC_ROWS} left join {unpivot(ANSWER_ROWS, ANSWER_LIST)} using (column_name) group by all)"""

VALIDATION_REPORT_SQL = f"""
with findings as {COLUMN_FINDINGS},
checks(check_name, problems) as (
    select 'schema', 0
    union all select 'null_values', sum(missing_count) from findings
    union all select 'missing_values', sum(missing_count + placeholder_count) from findings
    union all select 'valid_ranges', sum(invalid_count) from findings
    union all select 'duplicates', coalesce(sum(copies - 1), 0) from {DISTINCT_ANSWERS})
select check_name, problems = 0 as passed, problems::bigint as problem_count, total_rows,
       if(check_name = 'duplicates', round({safe_divide("100 * problems", "total_rows")}, 2), null)
           as duplicate_percentage
from checks, (select count(*) as total_rows from survey_rows)"""

MISSING_VALUES_SQL = f"""
select column_name, total_rows, missing_count, placeholder_count, missing_count + placeholder_count = 0 as passed,
       (count(*) filter (missing_count > 0) over ())::int as columns_with_missing
from {COLUMN_FINDINGS}"""

RANGE_CHECK_SQL = f"""
select column_name, lower_limit, upper_limit, actual_min, actual_max, invalid_count
from {COLUMN_FINDINGS} where invalid_count > 0"""

DUPLICATE_ROWS_SQL = f"""
select row_no, min(row_no) over same as first_row_no,
       row_number() over (same order by row_no) - 1 as copy_no, count(*) over same as set_size
from {ANSWER_ROWS} window same as (partition by {ANSWER_LIST}) qualify copy_no > 0"""
