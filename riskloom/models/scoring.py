"""Score rows with registered models (see ``export``), where each row specifies which model to use.

A small set of linear models is inlined as one Spark expression. Forests have too many branches for that, so tree
models, and any models served alongside them, are evaluated in NumPy one Arrow batch at a time. All models are
broadcast if they fit the size limit; otherwise only those referenced by the rows are. If those are still too
large, the models are cogrouped with their rows through a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from riskloom.functions.literals import double_sql, quoted
from riskloom.models import paths
from riskloom.session import materialize

# Limit on the total number of terms and nodes across all models; about 100 MB.
MAX_BROADCAST_PARAMETERS = 2_000_000

# A longer expression would generate a method too large for the JVM to JIT-compile.
_MAX_INLINE_TERMS = 64

# Up to this many distinct (feature, threshold) splits, each is evaluated once per row and shared across trees.
_MAX_SHARED_SPLITS = 4096

_ROWS_PER_GROUP = 250_000
_STEPS_PER_BATCH = 2**15
_ROWS_PER_BATCH = 2**14
_MODEL_KEY_EXPR = "concat(served_version, ':', served_model) as _model"

Predictor = Callable[[np.ndarray], np.ndarray]


class Scorer:
    """Scores rows with the models in ``models_df``, keyed by ``served_model`` and ``served_version``."""

    def __init__(
        self,
        models_df: DataFrame,
        features: Sequence[str],
        broadcast_limit: int = MAX_BROADCAST_PARAMETERS,
    ) -> None:
        self._features = list(features)
        self._broadcast_limit = broadcast_limit
        self._models = models_df.selectExpr(
            _MODEL_KEY_EXPR, "model_kind", "intercept", "terms", "nodes"
        )
        self._all_models = self._broadcast_if_small(self._models)

    def with_probability(
        self, rows: DataFrame, max_depth: int | None = None
    ) -> DataFrame:
        """Add the ``probability`` of class 1, or null for rows with no matching model.

        If ``max_depth`` is set, tree traversal stops at that depth.
        """
        keyed_df = rows.selectExpr("*", _MODEL_KEY_EXPR)
        broadcast_models = self._all_models
        if broadcast_models is None:
            keyed_df = materialize(keyed_df)
            broadcast_models = self._broadcast_if_small(
                self._models.join(keyed_df.select("_model").distinct(), "_model")
            )
        if broadcast_models is None:
            return self._apply_shuffled(keyed_df, max_depth).drop("_model", "_group")
        if _can_inline_models(broadcast_models.value):
            return keyed_df.withColumn(
                "probability",
                _linear_probability(broadcast_models.value, self._features),
            ).drop("_model")
        return self._apply_broadcast(keyed_df, broadcast_models, max_depth).drop(
            "_model"
        )

    def _broadcast_if_small(self, models_df: DataFrame) -> Broadcast | None:
        num_parameters = models_df.selectExpr(
            "coalesce(sum(1 + size(terms) + size(nodes)), 0)"
        ).collect()[0][0]
        if num_parameters > self._broadcast_limit:
            return None
        return models_df.sparkSession.sparkContext.broadcast(models_df.toArrow())

    def _apply_broadcast(
        self, rows: DataFrame, broadcast_models: Broadcast, max_depth: int | None
    ) -> DataFrame:
        features = self._features

        def score_batches(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            models = broadcast_models.value
            get_predictor = cache(
                lambda model_index: build_predictor(
                    models, model_index, features, max_depth
                )
            )
            for keys, *columns in batches:
                model_indices = (
                    pc.index_in(keys, models["_model"]).fill_null(-1).to_numpy()
                )
                values = as_matrix(columns)
                result = np.zeros(len(model_indices))
                for index in np.unique(model_indices[model_indices >= 0]):
                    result[model_indices == index] = get_predictor(index)(
                        values[model_indices == index]
                    )
                yield pa.array(result, mask=model_indices < 0)

        probability_udf = F.arrow_udf(score_batches, DoubleType())
        return rows.withColumn(
            "probability", probability_udf("_model", *map(quoted, features))
        )

    def _apply_shuffled(self, rows: DataFrame, max_depth: int | None) -> DataFrame:
        """Salt the model key to limit group size, then cogroup each group with a copy of its model and score it."""
        features = self._features

        def score_group(group: pa.Table, model: pa.Table) -> pa.Table:
            result = pa.nulls(len(group), pa.float64())
            if len(group) and len(model):
                values = as_matrix(group.select(features).columns)
                result = pa.array(
                    build_predictor(model, 0, features, max_depth)(values)
                )
            return group.append_column("probability", result)

        num_groups = max(1, math.ceil(rows.count() / _ROWS_PER_GROUP))
        salted_df = rows.selectExpr("*", f"pmod(xxhash64(*), {num_groups}) as _group")
        replicated_models_df = (
            salted_df.select("_model", "_group").distinct().join(self._models, "_model")
        )
        replicated_models_df = replicated_models_df.withColumnsRenamed(
            {"_model": "model", "_group": "group"}
        )
        cogrouped = salted_df.groupBy("_model", "_group").cogroup(
            replicated_models_df.groupBy("model", "group")
        )
        return cogrouped.applyInArrow(
            score_group,
            StructType([*salted_df.schema, StructField("probability", DoubleType())]),
        )


def _can_inline_models(models: pa.Table) -> bool:
    all_linear = set(models["model_kind"].to_pylist()) <= {"linear"}
    return (
        all_linear
        and len(models) + len(pc.list_flatten(models["terms"])) <= _MAX_INLINE_TERMS
    )


def _linear_probability(models: pa.Table, features: list[str]) -> Column:
    """Build a native Spark expression equivalent to ``build_predictor`` for each row's linear model."""
    probability = F.lit(None).cast("double")
    for model_key, intercept, terms in zip(
        models["_model"], models["intercept"], models["terms"]
    ):
        term_exprs = ["0d"]
        for index, term in zip(
            _get_feature_indices(terms.values, features), terms.as_py()
        ):
            value = f"double({quoted(features[index])})"
            weight, centre, scale = (
                double_sql(term[field]) for field in ("weight", "centre", "spread")
            )
            term_exprs.append(
                f"if(abs({value}) < double('inf'), {weight} * ({value} - {centre}) / {scale}, 0d)"
            )
        margin = f"{double_sql(intercept.as_py())} + ({' + '.join(term_exprs)})"
        logistic = F.expr(f"1 / (1 + exp(least(700d, -({margin}))))")
        probability = F.when(F.col("_model") == model_key.as_py(), logistic).otherwise(
            probability
        )
    return probability


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Stack feature columns into a matrix of doubles, converting nulls to NaN."""
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns],
        axis=1,
        dtype=float,
    )


def build_predictor(
    models: pa.Table,
    model_index: int,
    features: list[str],
    max_depth: int | None = None,
) -> Predictor:
    """Build an executor-side function that maps a feature matrix to probabilities for the model at ``model_index``."""
    kind = models["model_kind"][model_index].as_py()
    intercept = models["intercept"][model_index].as_py()
    if kind == "linear":
        predict_raw = _build_linear_predictor(
            models["terms"][model_index].values, features
        )
    elif kind in ("forest", "boosted"):
        predict_raw, num_trees = _build_tree_predictor(
            models["nodes"][model_index].values, features, max_depth
        )
        if kind == "forest":
            return lambda values: predict_raw(values) / num_trees
    else:
        raise ValueError(f"unknown model kind {kind!r}")
    return lambda values: 1 / (
        1 + np.exp(np.minimum(700, -(intercept + predict_raw(values))))
    )


def _build_linear_predictor(terms: pa.StructArray, features: list[str]) -> Predictor:
    """Build a function that sums the weighted, standardized features. Missing and infinite values contribute zero."""
    indexed_terms = list(zip(_get_feature_indices(terms, features), terms.to_pylist()))

    def predict_raw(values: np.ndarray) -> np.ndarray:
        result = np.zeros(len(values))
        for index, term in indexed_terms:
            value = np.where(
                np.isfinite(values[:, index]), values[:, index], term["centre"]
            )
            result += term["weight"] * (value - term["centre"]) / term["spread"]
        return result

    return predict_raw


def _build_tree_predictor(
    nodes: pa.StructArray, features: list[str], max_depth: int | None
) -> tuple[Predictor, int]:
    """Return a function that sums each row's leaf values, and the tree count. Missing values follow ``high_node``."""
    nodes = nodes.take(
        pc.sort_indices(nodes, [("tree_no", "ascending"), ("node_no", "ascending")])
    )
    tree_ids, node_ids, low_ids, high_ids, thresholds, leaf_values = (
        nodes.field(name).fill_null(0).to_numpy()
        for name in ("tree_no", "node_no", "low_node", "high_node", "cut", "leaf_value")
    )
    feature_indices = _get_feature_indices(nodes, features)
    is_leaf = np.asarray(nodes.field("feature").is_null())
    tree_offsets = tree_ids.astype(np.int64) << 32
    children = np.searchsorted(
        tree_offsets + node_ids,
        np.column_stack([tree_offsets + high_ids, tree_offsets + low_ids]),
    )
    children[is_leaf] = np.flatnonzero(is_leaf)[:, None]

    roots = level_nodes = np.flatnonzero(node_ids == 0)
    depth = 0
    while depth != max_depth and len(
        level_nodes := children[level_nodes[~is_leaf[level_nodes]]].ravel()
    ):
        depth += 1

    splits, node_to_split = _deduplicate_splits(feature_indices, thresholds)
    shared_depth = (
        min(depth, paths.MAX_LEVELS) if len(splits) <= _MAX_SHARED_SPLITS else 0
    )
    *upper_levels, frontier = paths.build_path_tables(children, roots, shared_depth)
    splits_by_level = [node_to_split[path_table] for path_table in upper_levels]
    thresholds_by_feature = {
        i: thresholds[splits[feature_indices[splits] == i], None]
        for i in np.unique(feature_indices[splits])
    }

    def traverse_shared_levels(values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the node each row reaches at ``shared_depth``, one batch of trees at a time."""
        trees_per_batch = max(
            1, _STEPS_PER_BATCH // max(len(values), frontier.shape[1])
        )
        tree_batches = [
            slice(start, start + trees_per_batch)
            for start in range(0, len(roots), trees_per_batch)
        ]
        if not shared_depth:
            yield from (frontier[batch] for batch in tree_batches)
            return
        split_bitsets = np.vstack(
            [
                paths.pack_bits(values[:, i].copy() <= cutoffs)
                for i, cutoffs in thresholds_by_feature.items()
            ]
        )
        for batch in tree_batches:
            batch_nodes = frontier[batch]
            path_codes = paths.traverse_trees(
                split_bitsets,
                [level[batch] for level in splits_by_level],
                len(batch_nodes),
                len(values),
            )
            yield batch_nodes.take(
                path_codes + np.arange(0, batch_nodes.size, frontier.shape[1])[:, None],
                mode="wrap",
            )

    def predict_raw(values: np.ndarray) -> np.ndarray:
        if len(values) > _ROWS_PER_BATCH:
            return np.concatenate(
                [predict_raw(half) for half in np.array_split(values, 2)]
            )
        result = np.zeros(len(values))
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        for current in traverse_shared_levels(values):
            for _ in range(depth - shared_depth):
                current = children.take(
                    2 * current
                    + (
                        flat_values.take(row_offsets + feature_indices.take(current))
                        <= thresholds.take(current)
                    )
                )
            for tree_predictions in leaf_values.take(current):
                result += tree_predictions
        return result

    return predict_raw, len(roots)


def _deduplicate_splits(
    feature_indices: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one node per distinct (feature, threshold) pair, sorted by pair, and each node's index into that array."""
    unique_thresholds, threshold_indices = np.unique(thresholds, return_inverse=True)
    return np.unique(
        feature_indices * len(unique_thresholds) + threshold_indices,
        return_index=True,
        return_inverse=True,
    )[1:]


def _get_feature_indices(entries: pa.StructArray, features: list[str]) -> np.ndarray:
    names = entries.field("feature")
    indices = pc.index_in(names, pa.array(features))
    if indices.null_count > names.null_count:
        raise ValueError(
            f"a model needs the features {set(names.drop_null().to_pylist()) - set(features)}"
        )
    return indices.fill_null(0).to_numpy().astype(np.intp)
