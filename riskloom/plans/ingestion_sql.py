"""DuckDB SQL queries for the expected output of the ingestion jobs."""

from riskloom.diabetes import SURVEY_COLUMNS
from riskloom.plans.common_sql import DECIMAL_PATTERN, ANSWER_SPEC_ROWS

PARSED_FILES = f"""
with lines as (
    select file_id, line_no, line_no = min(line_no) over (partition by file_id) as is_header,
           [trim(f, ' "' || chr(13) || chr(65279)) for f in string_split(line_text, ',')] as fields
    from survey_lines),
headers as (select file_id, fields as names from lines where is_header),
body as (
    select *, len(fields) > len(names) as overlong
    from lines join headers using (file_id) where not is_header and fields != ['']),
cells as (
    select file_id, line_no, q.*, list_contains(names, column_name) as present,
           fields[list_position(names, column_name)] as field,
           if(regexp_full_match(field, '{DECIMAL_PATTERN}') and isfinite(try_cast(field as double)),
              try_cast(field as double), null) as v
    from body, {ANSWER_SPEC_ROWS} q where not overlong)"""

HEADER_CHECK_SQL = f"""{PARSED_FILES}
select file_id,
       list_sort([name for name in {list(SURVEY_COLUMNS)} if name not in names]) as missing_columns,
       list_sort(list_distinct([name for name in names if name not in {["", *SURVEY_COLUMNS]}])) as extra_columns,
       list_has_all(names, {list(SURVEY_COLUMNS)}) as passed,
       (select count(*) - 1 from lines where lines.file_id = headers.file_id) as body_lines
from headers"""

CSV_INGEST_SQL = f"""{PARSED_FILES}
select file_id, line_no, {", ".join(f"max(v) filter (column_name = '{name}') as {name}" for name in SURVEY_COLUMNS)},
       (count(*) filter (field != '' and v is null))::int as unparsed
from cells group by all"""

FILE_VALIDATION_SQL = f"""{PARSED_FILES},
typed as (
    select file_id, line_no, list(v order by column_name) as answers,
           count(*) filter (present and v is null) as gaps,
           count(*) filter (present and not coalesce(v between lower_limit and upper_limit, false)) as invalid
    from cells group by all)
select file_id, count(line_no) as data_rows,
       (select count(*) from body where overlong and body.file_id = headers.file_id) as overlong_lines,
       len([name for name in {list(SURVEY_COLUMNS)} if name not in names])::int as absent_columns,
       coalesce(sum(gaps), 0)::bigint as null_cells, coalesce(sum(invalid), 0)::bigint as invalid_cells,
       count(answers) - count(distinct answers) as duplicate_rows,
       absent_columns + invalid_cells + duplicate_rows = 0
           and file_id not in (select file_id from body where overlong) as accepted
from headers left join typed using (file_id) group by file_id, names"""
