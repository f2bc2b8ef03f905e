"""Shared SQL fragments for the DuckDB reference queries. They favour clear correctness over performance."""

from riskloom.diabetes import SURVEY_COLUMN_SPECS, SURVEY_COLUMNS, FEATURES

NOW = "timestamp '2025-01-01'"
ANSWER_LIST = ", ".join(SURVEY_COLUMNS)
FEATURE_LIST = ", ".join(FEATURES)
ALL_FEATURES_NULL = f"coalesce({FEATURE_LIST}) is null"
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def nan_to_null(table: str, columns: tuple[str, ...]) -> str:
    replacements = ", ".join(
        f"if({name}::varchar like '%nan', null, {name}) as {name}" for name in columns
    )
    return f"(select * replace ({replacements}) from {table})"


def unpivot(table: str, columns: str) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``v``, keeping nulls."""
    return f"(from {table} unpivot include nulls (v for column_name in ({columns})))"


def safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)::double"


def latest_per_patient(
    table: str, order_by: str = "event_timestamp desc, write_id desc"
) -> str:
    return f"(from {table} qualify row_number() over (partition by patient_id order by {order_by}) = 1)"


ANSWER_ROWS = nan_to_null("survey_rows", SURVEY_COLUMNS)
DISTINCT_ANSWERS = f"(select min(row_no) as row_no, {ANSWER_LIST}, count(*) as copies from {ANSWER_ROWS} group by all)"
ANSWER_SPEC_ROWS = "(from (values {}) t(column_name, lower_limit, upper_limit, measurement_level))".format(
    ", ".join(
        f"('{spec.name}', {spec.lower}::double, {spec.upper}::double, '{spec.level}')"
        for spec in SURVEY_COLUMN_SPECS
    )
)

HISTORY = nan_to_null("feature_history", FEATURES)
STORE = nan_to_null("online_store", FEATURES)
SERVABLE_ROWS = latest_per_patient(
    f"(from {HISTORY} where event_timestamp between {NOW} - interval 3650 day and {NOW})"
)

DIAGNOSES_WITH_FEATURES = f"""(
    select d.*, h.write_id, h.event_timestamp as feature_timestamp, {FEATURE_LIST}
    from (select distinct * from diagnoses) d
    left join {HISTORY} h on h.patient_id = d.patient_id
        and h.event_timestamp between d.event_timestamp - interval 3650 day and d.event_timestamp
    qualify row_number() over (partition by diagnosis_id order by h.event_timestamp desc, write_id desc) = 1)"""

LATEST_MODELS = """(
    select model_name as served_model, max(model_version::int) as served_version from model_versions group by all)"""

PREDICTION_COLUMNS = """round(p, 4) as probability, (p >= 0.4)::int as prediction,
    case when p >= 0.4 then 'Diabetes/At risk' when p < 0.4 then 'No diabetes' end as risk_label"""


def score_rows(rows: str) -> str:
    """Build a subquery adding the predicted probability ``p``. ``rows`` needs the features, served model and version."""
    feature_value = f"x[list_position({list(FEATURES)}, feature)]::double"
    return f"""(
    with recursive cases as materialized (select row_number() over () as case_no, * from {rows}),
    models as (select model_name as served_model, model_version::int as served_version, * from model_versions),
    inputs as (select case_no, served_model, served_version, [{FEATURE_LIST}] as x from cases),
    tree_nodes as (select served_model, served_version, unnest(nodes, recursive := true) from models),
    linear_terms as (select served_model, served_version, unnest(terms, recursive := true) from models),
    walk as (
        select case_no, n.* from inputs join tree_nodes n using (served_model, served_version) where node_no = 0
        union all
        select case_no, n.*
        from (select case_no, w.served_model, w.served_version, tree_no,
                     if({feature_value} <= cut, low_node, high_node) as node_no
              from walk w join inputs using (case_no) where feature is not null)
        join tree_nodes n using (served_model, served_version, tree_no, node_no)),
    parts as (
        select case_no, tree_no as place, leaf_value as part from walk where feature is null
        union all
        select case_no, 0, if(isfinite({feature_value}), weight * ({feature_value} - centre) / spread, 0)
        from inputs join linear_terms using (served_model, served_version)),
    totals as (select case_no, sum(part order by place) as total, count(*) as parts from parts group by all)
    select cases.* exclude (case_no),
           if(model_kind = 'forest', total / parts, 1 / (1 + exp(-(intercept + total)))) as p
    from cases left join totals using (case_no) left join models using (served_model, served_version))"""
