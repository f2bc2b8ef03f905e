"""DuckDB reference queries for the cleaning and feature engineering jobs."""

from riskloom.plans.common_sql import ANSWER_ROWS, DISTINCT_ANSWERS

CLEANING_CTES = f"""
with kept as {DISTINCT_ANSWERS},
middle as (select median(nullif(bmi, 0)) as bmi_median from kept),
filled as (select kept.*, coalesce(nullif(bmi, 0), bmi_median) as filled_bmi from kept, middle),
bounds as (
    select quantile_cont(filled_bmi, 0.25) as q1, quantile_cont(filled_bmi, 0.75) as q3,
           if(q1 is null, null, greatest(10, q1 - 1.5 * (q3 - q1))) as lower_bound,
           q3 + 1.5 * (q3 - q1) as upper_bound
    from filled)"""

RISK_INDICATORS = """if(bmi >= 30, 1, 0) as bmi_binned,
    nullif(genhlth + highbp + bmi_binned, 'nan') as healthriskscore,
    nullif(bmi_binned + highbp + highchol, 'nan') as metabolic_risk,
    nullif(age * metabolic_risk, 'nan') as age_metabolic_risk"""

CLEANING_REPORT_SQL = f"""{CLEANING_CTES}
select raw_rows, kept_rows, raw_rows - kept_rows as removed_rows, filled_rows, bmi_median, bounds.*,
       (select count(*) from filled where filled_bmi < lower_bound or filled_bmi > upper_bound) as capped_rows
from (select count(*) as raw_rows from survey_rows),
     (select count(*) as kept_rows, count(*) - count(nullif(bmi, 0)) as filled_rows from kept), middle, bounds"""

RISK_FEATURES_SQL = f"select row_no, {RISK_INDICATORS} from {ANSWER_ROWS}"
