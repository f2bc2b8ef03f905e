"""Document quality classifier: a two-layer MLP over pooled random-indexing word vectors, with temperature scaling.

Word vectors are learned from all documents. The network is trained on a bounded sample of labelled documents,
whose vectors are pooled on the executors. Scoring takes one pass with no shuffle, and the model size depends only
on its hyperparameters.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import build_list_array, chunked_udf
from riskloom.llm.learning import sample_labelled_documents, minimise_with_adam, sigmoid
from riskloom.llm.random_indexing import learn_word_vectors, pool_word_vectors

MAX_EXAMPLES = 20_000
HIDDEN_UNITS = 32

_TRAINING_STEPS = 2000
_BATCH_SIZE = 128
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(0.1, 10, 201)


@dataclass(frozen=True)
class MlpClassifier:
    """An MLP with standardized inputs, one ReLU hidden layer and one output. Each layer's last row is its bias."""

    centre: np.ndarray
    spread: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def layers(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward pass and return the inputs, hidden activations and logits before temperature scaling."""
        inputs = _add_bias_column((features - self.centre) / self.spread)
        activations = _add_bias_column(np.maximum(0, inputs @ self.hidden))
        return inputs, activations, activations @ self.output

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.layers(features)[-1] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    word_vectors: np.ndarray
    network: MlpClassifier

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add the probability that each text is high quality. Null and blank texts are scored as empty text."""
        broadcast_vectors = docs.sparkSession.sparkContext.broadcast(self.word_vectors)
        network = self.network

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                network.probabilities(pool_word_vectors(texts, broadcast_vectors.value))
            )

        return docs.withColumn(
            output, chunked_udf(lambda: score_batch, "double")(docs[text])
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    seed: int = 42,
    key: str = "doc_id",
    text: str = "text",
) -> QualityModel:
    """Learn word vectors from all ``docs`` and train the network on at most ``max_examples`` labelled documents.

    Every fifth example is held out to calibrate the temperature. Without labels, all scores are 0.5.
    """
    vectors = learn_word_vectors(docs, text)
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    num_features = pool_word_vectors(pa.array([""]), vectors).size

    def pool_batch(texts: pa.Array) -> pa.Array:
        return build_list_array(
            np.arange(len(texts) + 1) * num_features,
            pool_word_vectors(texts, broadcast_vectors.value).ravel(),
        )

    sample = sample_labelled_documents(docs, labels, label, max_examples, key, text)
    examples = sample.rows.withColumn(
        "pooled", chunked_udf(lambda: pool_batch, "array<double>")("text")
    ).drop("text")
    examples = examples.toArrow().sort_by(
        [("label", "ascending"), ("example", "ascending")]
    )
    features = (
        examples["pooled"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_features)
    )
    y_true = examples["label"].to_numpy()
    weights = sample.class_weights[y_true]

    is_held_out = np.arange(1, len(y_true) + 1) % _CALIBRATION_STRIDE == 0
    network = fit_network(
        features[~is_held_out], y_true[~is_held_out], weights[~is_held_out], seed
    )
    temperature = fit_temperature(
        network.layers(features[is_held_out])[-1],
        y_true[is_held_out],
        weights[is_held_out],
    )
    return QualityModel(vectors, replace(network, temperature=temperature))


def fit_network(
    features: np.ndarray, y_true: np.ndarray, weights: np.ndarray, seed: int
) -> MlpClassifier:
    """Train the network by minimising weighted cross-entropy on random mini-batches."""
    rng = np.random.default_rng(seed)
    num_features = features.shape[1]
    hidden = rng.normal(0, num_features**-0.5, (num_features + 1, HIDDEN_UNITS))
    output = np.zeros(HIDDEN_UNITS + 1)
    if not len(y_true):
        return MlpClassifier(
            np.zeros(num_features), np.ones(num_features), hidden, output
        )
    mean = features.mean(axis=0)
    std = features.std(axis=0) + 1e-3
    loss_weights = weights / weights.mean() / _BATCH_SIZE

    def build_network(params: np.ndarray) -> MlpClassifier:
        return MlpClassifier(
            mean,
            std,
            params[: hidden.size].reshape(hidden.shape),
            params[hidden.size :],
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        batch_indices = rng.integers(len(y_true), size=_BATCH_SIZE)
        network = build_network(params)
        inputs, activations, logits = network.layers(features[batch_indices])
        logit_grads = (sigmoid(logits) - y_true[batch_indices]) * loss_weights[
            batch_indices
        ]
        hidden_grads = (np.outer(logit_grads, network.output) * (activations > 0))[
            :, :-1
        ]
        return (
            np.append(inputs.T @ hidden_grads, logit_grads @ activations)
            + _WEIGHT_DECAY * params
        )

    return build_network(
        minimise_with_adam(
            compute_gradient, np.append(hidden, output), _TRAINING_STEPS, _LEARNING_RATE
        )
    )


def fit_temperature(
    logits: np.ndarray, y_true: np.ndarray, weights: np.ndarray
) -> float:
    """Grid-search the temperature that minimises cross-entropy, or return 1 if there are no examples.

    Targets are smoothed as in Platt scaling, so a few separable examples cannot drive the temperature to zero.
    """
    if not len(y_true):
        return 1.0
    targets = np.where(
        y_true, 1 - 1 / (y_true.sum() + 2), 1 / (len(y_true) - y_true.sum() + 2)
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            np.argmin(
                (np.logaddexp(0, scaled_logits) - targets * scaled_logits) @ weights
            )
        ]
    )


def _add_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([matrix, np.ones(len(matrix))])
