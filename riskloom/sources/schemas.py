"""DDL schemas for all input tables."""

from riskloom.diabetes import SURVEY_COLUMNS, FEATURE_VIEW, FEATURES, TARGET

TERM_DDL = "feature string, centre double, spread double, weight double"
NODE_DDL = "tree_no int, node_no int, feature string, cut double, low_node int, high_node int, leaf_value double"


def _double_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


ANSWERS_DDL = _double_columns_ddl(*SURVEY_COLUMNS)

SCHEMAS = {
    "survey_lines": "file_id bigint, line_no bigint, line_text string",
    "survey_rows": f"row_no bigint, {ANSWERS_DDL}",
    "feature_history": (
        "write_id bigint, patient_id bigint, event_timestamp timestamp_ntz, written_at timestamp_ntz, "
        + FEATURE_VIEW.feature_ddl
    ),
    "diagnoses": f"diagnosis_id bigint, patient_id bigint, event_timestamp timestamp_ntz, {TARGET} int",
    "online_store": f"patient_id bigint, event_timestamp timestamp_ntz, {FEATURE_VIEW.feature_ddl}",
    "feature_pushes": "push_id bigint, received_at timestamp_ntz, payload string",
    "training_rows": f"patient_id bigint, event_timestamp timestamp_ntz, {_double_columns_ddl(*FEATURES, TARGET)}",
    "model_scores": (
        "run_id bigint, model_name string, data_split string, patient_id bigint, true_class int, "
        "score double, class_probs array<double>"
    ),
    "model_versions": (
        "model_name string, model_version string, created_at timestamp_ntz, model_kind string, "
        f"intercept double, terms array<struct<{TERM_DDL}>>, nodes array<struct<{NODE_DDL}>>"
    ),
    "score_requests": (
        "request_id bigint, received_at timestamp_ntz, model_name string, model_version string, "
        "patient_ids array<bigint>"
    ),
    "metric_pushes": (
        "push_id bigint, pushed_at timestamp_ntz, job_name string, site string, model_name string, "
        "metrics array<struct<metric_name string, value_text string>>"
    ),
    "metric_samples": (
        "metric_name string, job_name string, site string, model_name string, sampled_at timestamp_ntz, "
        "metric_value double"
    ),
}
