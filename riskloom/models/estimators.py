"""Estimators for the four model families and a common wrapper for their fitted models.

Decision trees and random forests are fitted as regressors on the 0/1 label. The variance criterion then picks
the same splits as Gini impurity, and a leaf's value is its weighted fraction of class 1. Spark's tree
classifiers would merge sibling leaves that predict the same class, which coarsens the probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml import classification as classifiers
from pyspark.ml import regression as regressors
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models import ensembles
from riskloom.models.ensembles import Ensemble
from riskloom.models.training_set import TrainingSet, feature_vector
from riskloom.operators.scaling import FeatureScale
from riskloom.session import create_small_df
from riskloom.settings import DEFAULT_PARAMS, Params
from riskloom.sources import storage


@dataclass(frozen=True)
class ModelFamily:
    """Spark ML training configuration. ``rows_per_task`` ranges from the minimum worthwhile task size to the maximum."""

    estimator: Callable[[Params, TrainingSet, int], Estimator]
    model_type: type
    rows_per_task: range
    standardized: bool = False


def _build_logistic_regression(
    params: Params, training: TrainingSet, seed: int
) -> Estimator:
    # Spark averages the loss, whereas the inverse regularization strength c applies to its sum.
    return classifiers.LogisticRegression(
        regParam=1 / (params["c"] * training.size),
        maxIter=params["max_iterations"],
        tol=1e-8,
        standardization=False,
        weightCol="weight",
    )


def _build_decision_tree(params: Params, training: TrainingSet, seed: int) -> Estimator:
    return regressors.DecisionTreeRegressor(
        maxDepth=params["max_depth"],
        minInstancesPerNode=params["min_leaf"],
        weightCol="weight",
        seed=seed,
    )


MODEL_FAMILIES = {
    "logistic_regression": ModelFamily(
        _build_logistic_regression,
        classifiers.LogisticRegressionModel,
        range(250_000, 1_000_000),
        standardized=True,
    ),
    "decision_tree": ModelFamily(
        _build_decision_tree,
        regressors.DecisionTreeRegressionModel,
        range(10_000, 1_000_000),
    ),
}

# Tree ensemble trainers. Each fits any number of parameter sets in shared passes over the data.
ENSEMBLE_TRAINERS = {
    "random_forest": ensembles.fit_forests,
    "boosted_trees": ensembles.fit_boosted,
}


@dataclass(frozen=True)
class FittedModel:
    """A fitted model with the feature order and standardization it expects."""

    family: str
    params: Params
    features: Sequence[str]
    scales: Sequence[FeatureScale]
    learned: Model | Ensemble

    @property
    def spark_model(self) -> Model:
        return (
            self.learned.as_spark_model()
            if isinstance(self.learned, Ensemble)
            else self.learned
        )

    @property
    def tree_weights(self) -> Sequence[float]:
        return (
            self.learned.tree_weights
            if isinstance(self.learned, Ensemble)
            else self.learned.treeWeights
        )

    def with_class_probabilities(self, rows: DataFrame) -> DataFrame:
        """Add a ``class_probs`` array column, in class order. Feature values must be finite."""
        if isinstance(self.learned, Ensemble):
            scored = rows.withColumn(
                "_share", self.learned.probability(rows.sparkSession)
            )
            return scored.selectExpr(
                "* except (_share)", "array(1 - _share, _share) as class_probs"
            )
        vector = feature_vector(self.features, self.scales)
        scored = self.spark_model.transform(
            rows.select(F.struct("*").alias("row"), vector.alias("features"))
        )
        if "probability" in scored.columns:
            return scored.select(
                "row.*", vector_to_array("probability").alias("class_probs")
            )
        positive_prob = "least(1d, greatest(0d, prediction))"
        return scored.selectExpr(
            "row.*", f"array(1 - {positive_prob}, {positive_prob}) as class_probs"
        )

    def with_probability(self, rows: DataFrame) -> DataFrame:
        """Add a ``probability`` column for class 1. Feature values must be finite."""
        scored = self.with_class_probabilities(rows)
        return scored.selectExpr(
            "* except (class_probs)", "class_probs[1] as probability"
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return normalized gain-based feature importances, highest first, or an empty list for non-tree models."""
        if self.family == "logistic_regression":
            return []
        model = self.learned
        scores = (
            model.importances()
            if isinstance(model, Ensemble)
            else model.featureImportances.toArray()
        )
        return sorted(
            zip(self.features, scores.tolist()), key=lambda item: (-item[1], item[0])
        )

    def save(self, spark: SparkSession, path: str, **metadata: Any) -> None:
        """Save the model and its model card, including extra ``metadata`` such as the decision threshold."""
        self.learned.write().overwrite().save(path)
        card = {
            "family": self.family,
            "params": self.params,
            "features": self.features,
            "scales": self.scales,
        }
        storage.create_json(spark, f"{path}/card.json", {**card, **metadata})


def fit(family: str, params: Params, training: TrainingSet, seed: int) -> FittedModel:
    """Fit a model, using ``DEFAULT_PARAMS`` for any parameters not provided."""
    if family in ENSEMBLE_TRAINERS:
        return fit_multiple(family, [params], training, seed)[0]
    spec = MODEL_FAMILIES[family]
    params = {**DEFAULT_PARAMS[family], **params}
    model = spec.estimator(params, training, seed).fit(
        training.vectors(spec.rows_per_task, spec.standardized)
    )
    return FittedModel(
        family,
        params,
        training.features,
        training.scales if spec.standardized else [],
        model,
    )


def fit_multiple(
    family: str, settings: Sequence[Params], training: TrainingSet, seed: int
) -> list[FittedModel]:
    """Fit one model per parameter set, as ``fit`` would. Ensembles share their passes over the data."""
    if family not in ENSEMBLE_TRAINERS:
        return [fit(family, params, training, seed) for params in settings]
    settings = [{**DEFAULT_PARAMS[family], **params} for params in settings]
    models = ENSEMBLE_TRAINERS[family](settings, training, seed)
    return [
        FittedModel(family, params, training.features, [], model)
        for params, model in zip(settings, models)
    ]


def read_model_card(spark: SparkSession, path: str) -> dict[str, Any]:
    return storage.read_json(spark, f"{path}/card.json")


def load(spark: SparkSession, path: str) -> FittedModel:
    card = read_model_card(spark, path)
    scales = [FeatureScale(*scale) for scale in card["scales"]]
    family = card["family"]
    features = tuple(card["features"])
    model = (
        ensembles.load(spark, path, features)
        if family in ENSEMBLE_TRAINERS
        else MODEL_FAMILIES[family].model_type.load(path)
    )
    return FittedModel(family, card["params"], features, scales, model)


def build_importance_table(
    spark: SparkSession, models: Sequence[FittedModel]
) -> DataFrame:
    """Build a DataFrame of ranked feature importances for each tree-based model."""
    ranked = [
        (model.family, feature, importance, rank)
        for model in models
        for rank, (feature, importance) in enumerate(model.importances(), 1)
    ]
    return create_small_df(
        spark,
        ranked,
        "model_name string, feature string, importance double, rank_no int",
    )
