"""Map each deterministic job to its reference SQL query."""

from riskloom.plans import (
    datasets,
    datasets_sql,
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    ingestion,
    ingestion_sql,
    monitoring,
    monitoring_sql,
    prediction,
    prediction_sql,
    retrieval,
    retrieval_sql,
    validation,
    validation_sql,
)
from riskloom.streaming import answers, features, metrics, results_sql, scoring

BATCH_SQL = {
    ingestion.survey_csv_ingest: ingestion_sql.CSV_INGEST_SQL,
    ingestion.survey_file_gate: ingestion_sql.FILE_VALIDATION_SQL,
    ingestion.survey_header_check: ingestion_sql.HEADER_CHECK_SQL,
    validation.duplicate_survey_rows: validation_sql.DUPLICATE_ROWS_SQL,
    validation.missing_value_report: validation_sql.MISSING_VALUES_SQL,
    validation.range_check_report: validation_sql.RANGE_CHECK_SQL,
    validation.validation_report: validation_sql.VALIDATION_REPORT_SQL,
    exploration.answer_value_counts: exploration_sql.VALUE_COUNTS_SQL,
    exploration.box_plot_stats: exploration_sql.BOX_PLOTS_SQL,
    exploration.category_class_crosstab: exploration_sql.BANDS_BY_CLASS_SQL,
    exploration.class_density_curves: exploration_sql.DENSITY_CURVES_SQL,
    exploration.column_profile: exploration_sql.COLUMN_PROFILE_SQL,
    exploration.continuous_histograms: exploration_sql.HISTOGRAMS_SQL,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX_SQL,
    exploration.diabetes_rate_by_flag: exploration_sql.RATE_BY_FLAG_SQL,
    exploration.iqr_outlier_table: exploration_sql.OUTLIER_COUNTS_SQL,
    exploration.outlier_rows: exploration_sql.OUTLIER_ROWS_SQL,
    exploration.target_correlations: exploration_sql.TARGET_CORRELATIONS_SQL,
    retrieval.feature_snapshot_backfill: retrieval_sql.SNAPSHOTS_SQL,
    retrieval.list_patients: retrieval_sql.PATIENT_LIST_SQL,
    retrieval.point_in_time_coverage: retrieval_sql.COVERAGE_SQL,
    retrieval.point_in_time_training_set: retrieval_sql.POINT_IN_TIME_SET_SQL,
    datasets.class_balance_report: datasets_sql.CLASS_BALANCE_SQL,
    datasets.encode_model_inputs: datasets_sql.MODEL_INPUTS_SQL,
    datasets.majority_baseline: datasets_sql.MAJORITY_BASELINE_SQL,
    datasets.standardize_features: datasets_sql.STANDARDIZED_FEATURES_SQL,
    evaluation.apply_class_thresholds: evaluation_sql.CLASS_DECISIONS_SQL,
    evaluation.classification_report: evaluation_sql.CLASSIFICATION_REPORT_SQL,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES_SQL,
    evaluation.model_assessment_report: evaluation_sql.ASSESSMENT_SQL,
    evaluation.model_run_report: evaluation_sql.MODEL_RUNS_SQL,
    evaluation.overfitting_report: evaluation_sql.OVERFITTING_SQL,
    evaluation.publish_model_metrics: evaluation_sql.MODEL_METRICS_SQL,
    evaluation.register_best_model: evaluation_sql.BEST_MODELS_SQL,
    evaluation.roc_auc: evaluation_sql.ROC_AUC_SQL,
    evaluation.roc_auc_one_vs_rest: evaluation_sql.ONE_VS_REST_AUC_SQL,
    evaluation.tune_class_thresholds: evaluation_sql.CLASS_THRESHOLDS_SQL,
    evaluation.tune_decision_threshold: evaluation_sql.THRESHOLD_SWEEP_SQL,
    prediction.backtest_registered_models: prediction_sql.BACKTEST_SQL,
    prediction.online_feature_lookup: prediction_sql.FEATURE_LOOKUP_SQL,
    prediction.request_missing_patients: prediction_sql.MISSING_PATIENTS_SQL,
    prediction.resolve_model_versions: prediction_sql.RESOLVED_VERSIONS_SQL,
    prediction.score_all_patients: prediction_sql.PATIENT_PREDICTIONS_SQL,
    prediction.score_patient_requests: prediction_sql.REQUEST_PREDICTIONS_SQL,
    monitoring.daily_inference_metrics: monitoring_sql.DAILY_INFERENCE_SQL,
    monitoring.dashboard_series: monitoring_sql.DASHBOARD_SERIES_SQL,
    monitoring.last_successful_runs: monitoring_sql.LAST_SUCCESSES_SQL,
    monitoring.latest_job_durations: monitoring_sql.JOB_DURATIONS_SQL,
    monitoring.metric_push_ingest: monitoring_sql.PUSHED_METRICS_SQL,
    monitoring.scraped_metric_history: monitoring_sql.SCRAPED_HISTORY_SQL,
}

STREAM_SQL = {
    answers.stream_survey_dedupe: results_sql.DISTINCT_ANSWERS_SQL,
    answers.stream_survey_quality: results_sql.RUNNING_QUALITY_SQL,
    features.stream_feature_push_upsert: results_sql.PUSHED_STORE_SQL,
    features.stream_online_materialize: results_sql.LATEST_FEATURES_SQL,
    features.stream_training_examples: results_sql.TRAINING_EXAMPLES_SQL,
    scoring.stream_rescore_patients: results_sql.CURRENT_RISKS_SQL,
    scoring.stream_score_requests: results_sql.RESPONSES_SQL,
    metrics.stream_current_metrics: results_sql.CURRENT_METRICS_SQL,
}
