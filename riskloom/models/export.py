"""Export a saved binary classifier to the model registry schema.

A registry row defines how to compute a probability without any ML library:

* ``linear``: logistic(``intercept`` + the sum over ``terms`` of weight * (value - centre) / spread)
* ``forest``: the mean of the trees' leaf values
* ``boosted``: logistic(``intercept`` + the sum of the trees' leaf values)

Tree traversal starts at node 0 and moves to ``low_node`` if the ``feature`` value is at most ``cut``, otherwise
to ``high_node``. A node with a null feature is a leaf.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal
from riskloom.models.estimators import FittedModel
from riskloom.session import create_small_df
from riskloom.sources.schemas import NODE_DDL, TERM_DDL

# Schema for reading the node table that Spark ML saves for a tree.
_SAVED_NODE_DDL = (
    "id int, prediction double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)


def export_model_definition(
    spark: SparkSession, model: FittedModel, model_path: str
) -> DataFrame:
    """Return one row with ``model_kind``, ``intercept``, ``terms`` and ``nodes``. Hyperparameters bound its size."""
    if model.family == "logistic_regression":
        weights = model.spark_model.coefficients.toArray().tolist()
        terms = [
            {**scale._asdict(), "weight": weight}
            for scale, weight in zip(model.scales, weights)
        ]
        array_columns_ddl = (
            f"terms array<struct<{TERM_DDL}>>, nodes array<struct<{NODE_DDL}>>"
        )
        row = ("linear", model.spark_model.intercept, terms, [])
        return create_small_df(
            spark, [row], f"model_kind string, intercept double, {array_columns_ddl}"
        )

    node_value, kind = F.col("prediction"), "forest"
    if model.family == "boosted_trees":
        # Spark's boosted margin is half the log-odds.
        factors = typed_literal(
            [2 * weight for weight in model.tree_weights], "array<double>"
        )
        node_value = node_value * factors[F.col("treeID")]
        kind = "boosted"
    is_split = F.col("leftChild") >= 0
    feature = F.get(
        typed_literal(list(model.features), "array<string>"), "split.featureIndex"
    )
    node = F.struct(
        F.col("treeID").alias("tree_no"),
        F.col("id").alias("node_no"),
        F.when(is_split, feature).alias("feature"),
        F.when(is_split, F.get("split.leftCategoriesOrThreshold", 0)).alias("cut"),
        F.when(is_split, F.col("leftChild")).alias("low_node"),
        F.when(is_split, F.col("rightChild")).alias("high_node"),
        # Internal nodes keep their value too: it is the prediction if the tree were pruned at that node.
        node_value.alias("leaf_value"),
    )
    return _read_saved_nodes(spark, model, model_path).select(
        F.lit(kind).alias("model_kind"),
        F.lit(0.0).alias("intercept"),
        typed_literal([], f"array<struct<{TERM_DDL}>>").alias("terms"),
        F.collect_list(node).alias("nodes"),
    )


def _read_saved_nodes(
    spark: SparkSession, model: FittedModel, model_path: str
) -> DataFrame:
    if model.family == "decision_tree":
        return (
            spark.read.schema(_SAVED_NODE_DDL)
            .parquet(f"{model_path}/data")
            .withColumn("treeID", F.lit(0))
        )
    reader = spark.read.schema(f"treeID int, nodeData struct<{_SAVED_NODE_DDL}>")
    return reader.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
