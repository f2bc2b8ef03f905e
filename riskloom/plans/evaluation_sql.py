"""DuckDB SQL queries for the expected output of the evaluation jobs."""

from riskloom.plans.common_sql import unpivot, safe_divide

_MODEL_COLS = "run_id, model_name"
_MODEL_SPLIT_COLS = f"{_MODEL_COLS}, data_split"
# Check NaN explicitly: DuckDB skips range predicates satisfied by Parquet statistics, which exclude NaN.
_IS_BINARY = "true_class in (0, 1) and score between 0 and 1 and not isnan(score)"
_IS_MULTICLASS = """true_class in (0, 1, 2) and len(class_probs) = 3
    and len([p for p in class_probs if p between 0 and 1]) = 3"""
_BINARY_SCORES = f"(from model_scores where {_IS_BINARY})"
_MULTICLASS_SCORES = f"(from model_scores where {_IS_MULTICLASS})"


def _argmax(probabilities: str) -> str:
    return f"(list_position({probabilities}, list_max({probabilities})) - 1)::int"


def _rank_sum_auc(rows: str, group_cols: str) -> str:
    """Build a subquery that computes AUC per group using the rank-sum formula."""
    return f"""(
    select {group_cols}, count(*) filter (true_class = 1) as positives, count(*) filter (true_class = 0) as negatives,
           (sum(mid_rank) filter (true_class = 1) - positives * (positives + 1) / 2)
               / nullif(positives * negatives, 0) as auc
    from (select *, rank() over (partition by {group_cols} order by score)
                    + (count(*) over (partition by {group_cols}, score) - 1) / 2 as mid_rank from {rows})
    group by {group_cols})"""


def _per_class_metrics(predictions_table: str) -> str:
    """Build a subquery for the precision, recall and F1 of each class present in ``true_class`` or ``guess``."""
    return f"""(
    select {_MODEL_SPLIT_COLS}, k, count(*) filter (true_class = k) as support, count(*) filter (guess = k) as guessed,
           count(*) filter (true_class = k and guess = k) as hits, {safe_divide("hits", "guessed")} as precision_value,
           {safe_divide("hits", "support")} as recall_value, {safe_divide("2 * hits", "support + guessed")} as f1_value,
           count(*) filter (true_class = guess) / count(*) as accuracy
    from {predictions_table}, range(3) t(k) group by {_MODEL_SPLIT_COLS}, k having support + guessed > 0)"""


CONFUSION_MATRICES_SQL = f"""
select {_MODEL_SPLIT_COLS}, truth as true_class, guess as predicted_class,
       count(*) filter (s.true_class = truth and (score >= 0.4)::int = guess) as row_count
from {_BINARY_SCORES} s, (values (0), (1)) a(truth), (values (0), (1)) b(guess) group by all"""

CLASSIFICATION_REPORT_SQL = f"""
with decided as (
    select *, if({_IS_BINARY}, (score > 0.5)::int, {_argmax("class_probs")}) as guess
    from model_scores where {_IS_BINARY} or {_IS_MULTICLASS}),
classes as {_per_class_metrics("decided")}
select {_MODEL_SPLIT_COLS}, k::varchar as entry, precision_value, recall_value, f1_value, support, accuracy from classes
union all
select {_MODEL_SPLIT_COLS}, 'macro', avg(precision_value), avg(recall_value), avg(f1_value), sum(support)::bigint, accuracy
from classes group by all
union all
select {_MODEL_SPLIT_COLS}, 'weighted', weighted_avg(precision_value, support), weighted_avg(recall_value, support),
       weighted_avg(f1_value, support), sum(support)::bigint, accuracy
from classes group by all"""

ROC_AUC_SQL = f"select * from {_rank_sum_auc(_BINARY_SCORES, _MODEL_SPLIT_COLS)}"

ONE_VS_REST_AUC_SQL = f"""
with problems as (
    select {_MODEL_SPLIT_COLS}, k, (true_class = k)::int as true_class, class_probs[k + 1] as score
    from {_MULTICLASS_SCORES}, range(3) t(k))
select {_MODEL_SPLIT_COLS}, max(positives + negatives) as used_rows,
       {", ".join(f"max(auc) filter (k = {k}) as auc_class_{k}" for k in range(3))},
       if(count(auc) = 3, weighted_avg(auc, positives), null) as auc_weighted
from {_rank_sum_auc("problems", _MODEL_SPLIT_COLS + ", k")} group by all"""

THRESHOLD_SWEEP_SQL = f"""
with swept as (
    select {_MODEL_COLS}, step_no::int as step_no, step_no / 100 as threshold,
           count(*) filter (true_class = 1 and score >= step_no / 100) as true_positives,
           count(*) filter (true_class = 0 and score >= step_no / 100) as false_positives,
           count(*) filter (true_class = 1 and score < step_no / 100) as false_negatives,
           {safe_divide("2 * true_positives", "2 * true_positives + false_positives + false_negatives")} as f1_value
    from {_BINARY_SCORES}, range(10, 90) t(step_no) where data_split = 'test' group by {_MODEL_COLS}, t.step_no)
select *, step_no = if(first(f1_value) over best_first = 0, 50, first(step_no) over best_first) as chosen
from swept window best_first as (partition by {_MODEL_COLS} order by f1_value desc, step_no)"""

CLASS_THRESHOLDS_SQL = f"""
with swept as (
    select {_MODEL_COLS}, k, step / 100 as candidate, count(*) filter (true_class = k) as support,
           count(*) filter (class_probs[k + 1] >= step / 100) as guessed,
           count(*) filter (class_probs[k + 1] >= step / 100 and true_class = k) as hits
    from {_MULTICLASS_SCORES}, (values (1), (2)) a(k), range(10, 90, 5) b(step) where data_split = 'test' group by all),
judged as (
    select *, {safe_divide("hits", "guessed")} >= 0.15 as eligible, {safe_divide("2 * hits", "support + guessed")} as f1 from swept)
select {_MODEL_COLS}, k as target_class,
       coalesce(first(candidate order by f1 desc, candidate) filter (eligible), 0.5) as threshold,
       coalesce(max(f1) filter (eligible), 0) as f1_value, bool_or(eligible) as tuned
from judged group by all"""

CLASS_DECISIONS_SQL = f"""
with tuned as (select {_MODEL_COLS}, list(threshold order by target_class) as t from ({CLASS_THRESHOLDS_SQL}) group by all),
weighted as (
    select *, class_probs as p,
           [p[1], if(p[2] >= t[1], p[2] / t[1], p[2]), if(p[3] >= t[2], p[3] / t[2], p[3])] as weights
    from {_MULTICLASS_SCORES} join tuned using ({_MODEL_COLS}) where data_split = 'test')
select {_MODEL_COLS}, patient_id, true_class, t[1] as threshold_1, t[2] as threshold_2,
       {_argmax("p")} as plain_class, {_argmax("weights")} as predicted_class
from weighted"""

_CLASS_METRICS = [
    f"{metric}_class_{k}" for k in (0, 1) for metric in ("precision", "recall", "f1")
]
_EVALUATION_CTES = f"""
with cuts as (
    select {_MODEL_COLS}, if(model_name = 'random_forest', 0.4, threshold) as threshold
    from ({THRESHOLD_SWEEP_SQL}) where chosen),
decided as (
    select *, if(data_split = 'test', score >= threshold, score > 0.5)::int as guess
    from {_BINARY_SCORES} join cuts using ({_MODEL_COLS})),
figures as (
    select {_MODEL_SPLIT_COLS}, accuracy, avg(recall_value) as recall_macro, weighted_avg(f1_value, support) as f1_weighted,
           weighted_avg(recall_value, support) as recall_weighted,
           weighted_avg(precision_value, support) as precision_weighted,
           {", ".join(f"max(if(k = {name[-1]}, {name.split('_')[0]}_value, 0)) as {name}" for name in _CLASS_METRICS)}
    from {_per_class_metrics("decided")} group by all),
judged as (from figures join {_rank_sum_auc(_BINARY_SCORES, _MODEL_SPLIT_COLS)} using ({_MODEL_SPLIT_COLS}) join cuts using ({_MODEL_COLS})),
test as (from judged where data_split = 'test'),
train as (from judged where data_split = 'train')"""

ASSESSMENT_SQL = f"""{_EVALUATION_CTES},
majorities as (select {_MODEL_COLS}, positives > negatives as says_yes from train)
select {_MODEL_COLS}, threshold, accuracy, precision_class_1, recall_class_1, f1_class_1, f1_weighted, auc,
       if(says_yes, positives, negatives) / (positives + negatives) as baseline_accuracy,
       {safe_divide("if(says_yes, positives, 0)", "positives")} as baseline_recall,
       accuracy > baseline_accuracy as beats_accuracy, recall_class_1 > baseline_recall as beats_recall
from test left join majorities using ({_MODEL_COLS})"""

OVERFITTING_SQL = f"""{_EVALUATION_CTES}
select {_MODEL_COLS}, train.accuracy as train_accuracy, test.accuracy as test_accuracy,
       train_accuracy - test_accuracy as accuracy_gap, train.recall_macro as train_recall_macro,
       test.recall_weighted as test_recall_weighted, test.recall_macro as test_recall_macro,
       accuracy_gap > 0.1 as is_overfitting
from test join train using ({_MODEL_COLS})"""

_REPORTED_METRICS = ["accuracy", "auc", "recall_macro"]
_REPORTED_METRICS += [
    f"{name}_{suffix}"
    for name in ("precision", "recall", "f1")
    for suffix in ("class_0", "class_1", "weighted")
]
MODEL_RUNS_SQL = f"""{_EVALUATION_CTES}
select {_MODEL_COLS}, test.threshold,
       {", ".join(f"train.{name} as train_{name}, test.{name} as test_{name}" for name in _REPORTED_METRICS)}
from test left join train using ({_MODEL_COLS})"""

BEST_MODELS_SQL = f"""{_EVALUATION_CTES},
best as (
    select {_MODEL_COLS}, threshold, recall_class_1, 'diabetes_' || model_name as registered_name from test
    qualify 1 = row_number() over (partition by run_id order by recall_class_1 desc,
        list_position(['logistic_regression', 'random_forest', 'decision_tree', 'boosted_trees'], model_name),
        model_name)),
highest as (select model_name as registered_name, max(model_version::int) as top from model_versions group by 1)
select best.*, (coalesce(top, 0) + row_number() over (partition by model_name order by run_id))::int as new_version
from best left join highest using (registered_name)"""

_PUBLISHED_METRICS = [
    "accuracy",
    "recall_macro",
    "auc_roc",
    "auc_roc_class_0",
    "auc_roc_class_1",
    *_CLASS_METRICS,
]
MODEL_METRICS_SQL = f"""{_EVALUATION_CTES},
named as (select *, auc as auc_roc, auc as auc_roc_class_0, auc as auc_roc_class_1 from test)
select {_MODEL_COLS}, 'best_test_' || column_name as metric_name, 'diabetes_train' as job_name, v as metric_value
from {unpivot("named", ", ".join(_PUBLISHED_METRICS))} where v is not null"""
