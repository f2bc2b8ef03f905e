"""Random forests and boosted trees stored as node tables, saved in Spark ML format and scored in Arrow batches.

Spark ML's trainer keeps a count per row and tree and traverses every tree one row at a time, which is too slow
for hundreds of trees on millions of rows. ``forests`` and ``boosting`` train the same kinds of tree instead.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.ml.util import MLWriter
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted
from riskloom.models import boosting, forests
from riskloom.models.bins import BINS
from riskloom.models.scoring import as_matrix, build_predictor
from riskloom.models.training_set import TrainingSet
from riskloom.models.trees import Tree, node_values
from riskloom.session import new_shared_path, create_small_df
from riskloom.settings import Params

_SPARK_MODELS = {
    "forest": RandomForestRegressionModel,
    "boosted": GBTClassificationModel,
}

# Convert between the ``Ensemble.nodes`` and Spark ML schemas. Impurities are NaN, as split selection does not need them.
_TO_SPARK_NODE_EXPR = """struct(
    node_no as id, value as prediction, double('nan') as impurity,
    array(weight, weight * value, double('nan')) as impurityStats, size as rawCount, coalesce(gain, -1) as gain,
    coalesce(low_node, -1) as leftChild, coalesce(high_node, -1) as rightChild,
    struct(
        coalesce(feature, -1) as featureIndex, array_compact(array(cut)) as leftCategoriesOrThreshold,
        -1 as numCategories
    ) as split
) as nodeData"""
_FROM_SPARK_NODE_EXPRS = (
    "treeID as tree_no",
    "id as node_no",
    "nullif(split.featureIndex, -1) as feature",
    "get(split.leftCategoriesOrThreshold, 0) as cut",
    "nullif(leftChild, -1) as low_node",
    "nullif(rightChild, -1) as high_node",
    "prediction as value",
    "impurityStats[0] as weight",
    "rawCount as size",
    "if(leftChild < 0, null, gain) as gain",
)


@dataclass(frozen=True)
class Ensemble:
    """A tree ensemble of ``kind`` 'forest' or 'boosted'. ``spark_params`` holds its parameters under Spark ML names."""

    kind: str
    features: Sequence[str]
    nodes: pa.Table
    tree_weights: Sequence[float]
    spark_params: Mapping[str, Any]

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability of class 1, using the same scoring logic as the registered model."""
        features = list(self.features)
        broadcast_model = spark.sparkContext.broadcast(self._definition())

        def predict_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            predict = build_predictor(broadcast_model.value, 0, features)
            for batch in batches:
                yield pa.array(
                    predict(as_matrix(batch if len(features) > 1 else [batch]))
                )

        return F.arrow_udf(predict_batches, "double")(
            *(F.col(quoted(name)).cast("double") for name in features)
        )

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total split gain. Trees in a forest are weighted equally."""
        splits = self.nodes.drop_null()
        tree_ids = splits["tree_no"].to_numpy()
        gains = splits["gain"].to_numpy() * splits["weight"].to_numpy()
        if self.kind == "forest":
            gains = gains / np.bincount(tree_ids, gains)[tree_ids]
        return np.bincount(splits["feature"].to_numpy(), gains, len(self.features)) / (
            gains.sum() or 1
        )

    def as_spark_model(self) -> Model:
        path = new_shared_path(SparkSession.active(), "model")
        self.write().save(path)
        return _SPARK_MODELS[self.kind].load(path)

    def write(self) -> MLWriter:
        return _EnsembleWriter(self)

    def _definition(self) -> pa.Table:
        # The boosted margin is half the log-odds.
        factors = np.array(self.tree_weights) * (2 if self.kind == "boosted" else 1)
        values = (
            self.nodes["value"].to_numpy() * factors[self.nodes["tree_no"].to_numpy()]
        )
        nodes = self.nodes.select(
            ["tree_no", "node_no", "cut", "low_node", "high_node"]
        )
        nodes = nodes.append_column(
            "feature", pc.take(pa.array(self.features), self.nodes["feature"])
        )
        node_structs = (
            nodes.append_column("leaf_value", pa.array(values))
            .to_struct_array()
            .combine_chunks()
        )
        nodes_column = pa.ListArray.from_arrays([0, len(node_structs)], node_structs)
        return pa.table(
            {"model_kind": [self.kind], "intercept": [0.0], "nodes": nodes_column}
        )


def fit_forests(
    settings: Sequence[Params], training: TrainingSet, seed: int
) -> list[Ensemble]:
    """Fit one class-balanced random forest per parameter set."""
    settings = [_validate_params(params, training) for params in settings]
    models = []
    for params, trees in zip(
        settings, forests.grow(training.binned, training.class_weights, settings, seed)
    ):
        spark_params = {
            "numTrees": params["trees"],
            "maxDepth": params["max_depth"],
            "minInstancesPerNode": params["min_leaf"],
            "featureSubsetStrategy": str(params["features_per_split"]),
            "seed": seed,
        }
        models.append(
            Ensemble(
                "forest",
                training.features,
                _build_node_table(trees, training),
                [1.0] * len(trees),
                spark_params,
            )
        )
    return models


def fit_boosted(
    settings: Sequence[Params], training: TrainingSet, seed: int
) -> list[Ensemble]:
    """Fit one gradient-boosted model per parameter set, without class weights."""
    settings = [_validate_params(params, training) for params in settings]
    models = []
    for params, trees in zip(settings, boosting.grow(training.binned, settings, seed)):
        spark_params = {
            "maxIter": params["trees"],
            "maxDepth": params["max_depth"],
            "stepSize": float(params["learning_rate"]),
            "subsamplingRate": float(params["row_share"]),
            "featureSubsetStrategy": str(float(params["column_share"])),
            "seed": seed,
        }
        nodes = _build_node_table(trees, training)
        models.append(
            Ensemble(
                "boosted",
                training.features,
                nodes,
                boosting.tree_weights(params),
                spark_params,
            )
        )
    return models


def load(spark: SparkSession, path: str, features: Sequence[str]) -> Ensemble:
    """Load an ensemble saved by this module or by Spark ML."""
    metadata = json.loads(spark.read.text(f"{path}/metadata").first().value)
    kind = next(
        kind
        for kind, model_cls in _SPARK_MODELS.items()
        if metadata["class"].endswith(model_cls.__name__)
    )
    saved_nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = (
        saved_nodes.selectExpr(*_FROM_SPARK_NODE_EXPRS)
        .toArrow()
        .sort_by([("tree_no", "ascending"), ("node_no", "ascending")])
    )
    tree_rows = sorted(spark.read.parquet(f"{path}/treesMetadata").collect())
    return Ensemble(
        kind,
        features,
        nodes,
        [weight for *_, weight in tree_rows],
        metadata["paramMap"],
    )


class _EnsembleWriter(MLWriter):
    def __init__(self, ensemble: Ensemble) -> None:
        super().__init__()
        self._ensemble = ensemble

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        ensemble = self._ensemble
        model_cls = _SPARK_MODELS[ensemble.kind]
        sizes = {
            "numFeatures": len(ensemble.features),
            "numTrees": len(ensemble.tree_weights),
        }
        model_metadata = self._metadata(
            f"{model_cls.__module__.removeprefix('pyspark.ml.')}.{model_cls.__name__}",
            sizes,
        )
        tree_metadata = json.dumps(
            self._metadata("regression.DecisionTreeRegressionModel", {"paramMap": {}})
        )
        tree_rows = [
            (tree_id, tree_metadata, weight)
            for tree_id, weight in enumerate(ensemble.tree_weights)
        ]
        tables = {
            "treesMetadata": create_small_df(
                spark, tree_rows, "treeID int, metadata string, weights double"
            ),
            "data": spark.createDataFrame(ensemble.nodes).selectExpr(
                "tree_no as treeID", _TO_SPARK_NODE_EXPR
            ),
        }
        create_small_df(
            spark, [(json.dumps(model_metadata),)], "value string"
        ).write.text(f"{path}/metadata")
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")

    def _metadata(
        self, class_name: str, overrides: Mapping[str, Any]
    ) -> dict[str, Any]:
        return {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": int(1000 * time.time()),
            "sparkVersion": self.sparkSession.version,
            "uid": self._ensemble.kind,
            "paramMap": self._ensemble.spark_params,
            "defaultParamMap": {"impurity": "variance"},
            **overrides,
        }


def _validate_params(params: Params, training: TrainingSet) -> Params:
    """Return the parameters with counts cast to integers. Raise ``ValueError`` for invalid values."""
    if training.classes != 2:
        raise ValueError("tree ensembles tell two classes apart")
    int_minimums = {
        name: minimum
        for name, minimum in {"trees": 1, "max_depth": 0, "min_leaf": 1}.items()
        if name in params
    }
    invalid = [
        name
        for name, minimum in int_minimums.items()
        if params[name] < minimum or params[name] % 1
    ]
    invalid += [
        name
        for name in ("learning_rate", "row_share")
        if not 0 < params.get(name, 1) <= 1
    ]
    if invalid:
        raise ValueError(f"invalid values for {invalid} in {dict(params)}")
    return {**params, **{name: int(params[name]) for name in int_minimums}}


def _build_node_table(trees: Sequence[Tree], training: TrainingSet) -> pa.Table:
    nodes = np.concatenate([tree.nodes for tree in trees])
    sizes = [len(tree.nodes) for tree in trees]
    thresholds = np.stack(
        [
            np.pad(bin_edges, (0, BINS - len(bin_edges)))
            for bin_edges in training.binned.cuts
        ]
    )
    is_leaf = nodes["low"] == 0
    return pa.table(
        {
            "tree_no": np.arange(len(trees), dtype=np.int32).repeat(sizes),
            "node_no": np.concatenate(
                [np.arange(size, dtype=np.int32) for size in sizes]
            ),
            "feature": pa.array(nodes["feature"].copy(), mask=is_leaf),
            "cut": pa.array(thresholds[nodes["feature"], nodes["bin"]], mask=is_leaf),
            "low_node": pa.array(nodes["low"].copy(), mask=is_leaf),
            "high_node": pa.array(nodes["low"] + 1, mask=is_leaf),
            "value": node_values(nodes),
            "weight": nodes["weight"].copy(),
            "size": nodes["rows"].astype(np.int64),
            "gain": pa.array(
                nodes["gain"] / np.where(is_leaf, 1, nodes["weight"]), mask=is_leaf
            ),
        }
    )
