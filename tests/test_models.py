"""Tests for fitted models: holdout performance, exact optima, and consistent predictions after save and export."""

import numpy as np
import pytest

from riskloom.diabetes import FEATURES
from riskloom.models import estimators, export
from riskloom.models.scoring import Scorer
from riskloom.models.training_set import TrainingSet
from riskloom.plans.datasets import load_valid_examples
from riskloom.settings import TrainingSettings
from riskloom.sources.workspace import Workspace
from riskloom.stores.registry import ModelRegistry
from tests.support import (
    assert_tables_equal,
    read_csv_files,
    collect_sorted_tuples,
)

SMALL_MODEL_PARAMS = {
    "logistic_regression": {"c": 0.1},
    "random_forest": {"trees": 6, "max_depth": 4, "min_leaf": 5},
    "decision_tree": {"max_depth": 6, "min_leaf": 2},
    "boosted_trees": {"trees": 4, "max_depth": 3, "learning_rate": 0.1},
}
SERVED_MODEL_EXPRS = ("*", "'model' as served_model", "1 as served_version")


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return load_valid_examples(Workspace(spark, small_dir))


@pytest.fixture(scope="module")
def training(examples):
    return TrainingSet(examples, FEATURES, ["patient_id"])


def probabilities(scored_df):
    return dict(scored_df.select("patient_id", "probability").collect())


def build_exported_scorer(spark, model, path):
    model.save(spark, str(path))
    return Scorer(
        export.export_model_definition(spark, model, str(path)).selectExpr(
            *SERVED_MODEL_EXPRS
        ),
        FEATURES,
    )


@pytest.mark.parametrize("family", SMALL_MODEL_PARAMS)
def test_save_and_export_preserve_probabilities(
    spark, examples, training, tmp_path, family
):
    model = estimators.fit(family, SMALL_MODEL_PARAMS[family], training, seed=1)
    expected = probabilities(model.with_probability(examples))
    scorer = build_exported_scorer(spark, model, tmp_path / "model")
    assert len(set(expected.values())) > 5
    assert probabilities(
        scorer.with_probability(examples.selectExpr(*SERVED_MODEL_EXPRS))
    ) == pytest.approx(expected, abs=1e-12)
    assert (
        probabilities(
            estimators.load(spark, str(tmp_path / "model")).with_probability(examples)
        )
        == expected
    )


@pytest.mark.parametrize("family", ["random_forest", "boosted_trees"])
def test_seeded_fit_is_independent_of_parallelism_and_partitioning(
    spark, large_dir, monkeypatch, family
):
    examples = load_valid_examples(Workspace(spark, large_dir))
    results = []
    for parallelism in (1, 6):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        training = TrainingSet(
            examples.repartition(parallelism), FEATURES, ["patient_id"]
        )
        results.append(
            probabilities(
                estimators.fit(
                    family, SMALL_MODEL_PARAMS[family], training, 1
                ).with_probability(examples)
            )
        )
    assert results[0] == pytest.approx(results[1], abs=1e-9)


def test_max_fit_rows_preserves_class_proportions(examples, training):
    sampled = TrainingSet(
        examples, FEATURES, ["patient_id"], TrainingSettings(max_fit_rows=100)
    )
    assert sampled.class_sizes == {
        label: size * 100 // training.size
        for label, size in training.class_sizes.items()
    }


@pytest.mark.parametrize("family", ["decision_tree", "random_forest"])
def test_truncated_deep_trees_match_shallow_trees(
    spark, examples, training, tmp_path, family
):
    deep, shallow = (
        estimators.fit(family, {"max_depth": depth, "min_leaf": 2}, training, 1)
        for depth in (6, 3)
    )
    truncated_df = build_exported_scorer(
        spark, deep, tmp_path / "model"
    ).with_probability(examples.selectExpr(*SERVED_MODEL_EXPRS), 3)
    assert probabilities(truncated_df) == pytest.approx(
        probabilities(shallow.with_probability(examples)), abs=1e-12
    )


@pytest.mark.parametrize("room_for_wanted", [True, False])
def test_scores_are_unchanged_when_registry_exceeds_broadcast_limit(
    spark, odd_dir, capsys, room_for_wanted
):
    workspace = Workspace(spark, odd_dir)
    models_df = ModelRegistry(workspace).servable()
    requested_models = "'diabetes_random_forest', 9, 'diabetes_boosted_trees', 1, 'diabetes_logistic_regression', 3, null, null"
    df = workspace.read("online_store").selectExpr(
        "*", f"stack(4, {requested_models}) as (served_model, served_version)"
    )
    num_params = models_df.selectExpr("sum(size(terms) + size(nodes))").first()[0]
    scored_df = Scorer(
        models_df, FEATURES, broadcast_limit=num_params if room_for_wanted else 0
    ).with_probability(df)
    scored_df.explain()
    assert ("CoGroups" in capsys.readouterr().out) != room_for_wanted
    assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(
        Scorer(models_df, FEATURES).with_probability(df)
    )


def test_linear_model_scores_in_jvm_and_matches_mixed_model_scorer(
    spark, odd_dir, capsys
):
    workspace = Workspace(spark, odd_dir)
    registry = ModelRegistry(workspace)
    df = workspace.read("online_store").selectExpr(
        "* except (bmi)",
        "explode(cast(array('31.5', '1e30', '-1e30', 'inf', '-inf', 'nan', null) as array<float>)) as bmi",
    )
    served_model_expr = "stack(2, 'diabetes_logistic_regression', 3, null, null) as (served_model, served_version)"
    df = df.selectExpr("*", served_model_expr)
    linear_only_df = Scorer(
        registry.find("diabetes_logistic_regression", "3"), FEATURES
    ).with_probability(df)
    linear_only_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert (
        2 * linear_only_df.filter("probability between 0 and 1").count()
        == df.count()
        > 0
    )
    assert_tables_equal(
        linear_only_df.toArrow(),
        Scorer(registry.servable(), FEATURES).with_probability(df).toArrow(),
    )
