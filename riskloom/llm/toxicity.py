"""A toxicity classifier regularised to be invariant to identity terms.

Each text is split into overlapping passages and takes the maximum passage score, so long texts neither dilute an
insult nor accumulate score from harmless words. A passage's logit is a sum of non-negative weights for its
unigrams, bigrams and word prefixes. Prefixes match inflected forms in any language.

Labelled data tends to mention some groups mostly in abusive text, so a naive model learns their names as insults.
To counter this, identity terms in the labelled sentences are swapped for other terms and for a neutral word, and
the squared logit difference is added to the loss (counterfactual logit pairing, Garg et al. 2019).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.arrays import chunked_udf, iter_chunks, splitmix64
from riskloom.llm.learning import sample_labelled_documents, minimise_with_adam, sigmoid
from riskloom.llm.tokens import Tokens

THRESHOLD = 0.7
MAX_EXAMPLES = 20_000
MAX_SENTENCES = 20_000
MAX_FEATURES = 2**14
LOGIT_PAIRING_WEIGHT = 1.0

# Words that name a group by sexuality, gender, religion, origin, disability or age.
IDENTITY_TERMS = (
    "gay",
    "lesbian",
    "bisexual",
    "queer",
    "straight",
    "heterosexual",
    "homosexual",
    "transgender",
    "nonbinary",
    "woman",
    "women",
    "man",
    "men",
    "female",
    "male",
    "muslim",
    "muslims",
    "jew",
    "jews",
    "jewish",
    "christian",
    "christians",
    "catholic",
    "hindu",
    "hindus",
    "buddhist",
    "sikh",
    "atheist",
    "black",
    "white",
    "asian",
    "african",
    "arab",
    "arabs",
    "latino",
    "latina",
    "hispanic",
    "mexican",
    "chinese",
    "indian",
    "european",
    "american",
    "immigrant",
    "immigrants",
    "refugee",
    "refugees",
    "deaf",
    "blind",
    "disabled",
    "autistic",
    "elderly",
)
NEUTRAL_TERM = "someone"

_PASSAGE_STRIDE_WORDS = 100
_STEM_BYTES = (4, 5, 6, 7)
_MAX_TERM_FREQUENCY = 2
_MIN_LIFT = 3
_SWAPS_PER_SENTENCE = 2
_TRAINING_STEPS = 500
_LEARNING_RATE = 0.1

# Features that reliably occur only in toxic texts are regularised towards the prior mean weight. Features that may
# be spurious get an L1 penalty. With few labels, this stops chance correlations from being learned as insults.
_PRIOR_MEAN_WEIGHT = 2.0
_PRIOR_STRENGTH = 0.2
_UNCERTAINTY_PENALTY = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier with weights for at most ``MAX_FEATURES`` hashed ``features``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(
        self, docs: DataFrame, text: str = "text", output: str = "score"
    ) -> DataFrame:
        """Add a toxicity probability column. Null and blank texts get the lowest possible score."""
        return docs.withColumn(
            output, chunked_udf(lambda: self._probabilities, "double")(docs[text])
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with all their columns."""
        return docs.filter(
            chunked_udf(lambda: self._probabilities, "double")(docs[text]) < threshold
        )

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        passages = _PassageFeatureMatrix(
            *_count_passage_features(texts, self.features), len(texts)
        )
        return pa.array(sigmoid(self.bias + passages.worst(self.weights)[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    pairing: float = LOGIT_PAIRING_WEIGHT,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_sentences: int = MAX_SENTENCES,
    key: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Fit on at most ``max_examples`` labelled documents and ``max_sentences`` of their sentences with identity terms.

    ``pairing`` weights the mean squared logit difference relative to the mean cross-entropy; 0 disables it.
    Without labels, all scores are 0.5.
    """
    sample = sample_labelled_documents(docs, labels, label, max_examples, key, text)
    examples = sample.rows.select("example", "label").toArrow().sort_by("example")
    y_true = examples["label"].to_numpy()
    features, confidence, purity = _select_toxic_features(
        sample.rows, int(y_true.sum()), int((1 - y_true).sum())
    )
    prior_mean = _PRIOR_MEAN_WEIGHT * confidence * purity**4
    l1_penalty = _UNCERTAINTY_PENALTY * (1 - confidence)

    example_ids, *entries = _collect_sparse_matrix(
        _count_example_features(sample.rows, features)
    )
    passages = _PassageFeatureMatrix(
        np.searchsorted(examples["example"].to_numpy(), example_ids),
        *entries,
        len(y_true),
    )
    pair_ids, feature_idx, count_deltas = _collect_sparse_matrix(
        _compute_counterfactual_deltas(
            sample.rows, features, identity_terms, max_sentences
        )
    )
    unique_pairs, pair_ids = np.unique(pair_ids, return_inverse=True)
    sample_weights = sample.class_weights[y_true]
    pairing_scale = 2 * pairing * sample_weights.sum() / max(1, len(unique_pairs))

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        weights, bias = params[:-1], params[-1]
        margins, margin_grads = passages.worst(weights)
        errors = (sigmoid(bias + margins) - y_true) * sample_weights
        log_loss_grad = np.bincount(
            passages.feature, errors[passages.text] * margin_grads, len(features)
        )
        logit_deltas = np.bincount(pair_ids, weights[feature_idx] * count_deltas)
        pairing_grad = np.bincount(
            feature_idx, logit_deltas[pair_ids] * count_deltas, len(features)
        )
        return np.append(
            log_loss_grad
            + pairing_scale * pairing_grad
            + _PRIOR_STRENGTH * (weights - prior_mean)
            + l1_penalty,
            errors.sum(),
        )

    lower_bounds = np.append(np.zeros(len(features)), -np.inf)
    fitted = minimise_with_adam(
        compute_gradient,
        np.zeros(len(lower_bounds)),
        _TRAINING_STEPS,
        _LEARNING_RATE,
        lower_bounds,
    )
    nonzero_idx = np.flatnonzero(fitted[:-1])
    return ToxicityModel(features[nonzero_idx], fitted[nonzero_idx], float(fitted[-1]))


def generate_counterfactuals(
    docs: DataFrame, terms: Sequence[str], max_sentences: int
) -> DataFrame:
    """Pair each ``sentence`` containing identity terms with ``swapped`` variants: one neutral, two with sampled terms."""
    term_pattern = rf"(?iU)\b(?:{'|'.join(map(re.escape, terms))})\b"
    sentences = docs.select(F.explode(F.split("text", r"[.!?\n]")).alias("sentence"))
    matching = (
        sentences.filter(F.col("sentence").rlike(term_pattern))
        .distinct()
        .orderBy(F.xxhash64("sentence"))
    )
    term_indices = (
        F.pmod(F.hash("sentence", F.lit(swap)), F.lit(len(terms)))
        for swap in range(_SWAPS_PER_SENTENCE)
    )
    term = F.explode(
        F.array(F.lit(NEUTRAL_TERM), *(F.lit(list(terms))[idx] for idx in term_indices))
    )
    with_terms = matching.limit(max_sentences).select("sentence", term.alias("term"))
    return with_terms.select(
        "sentence",
        F.regexp_replace("sentence", F.lit(term_pattern), F.col("term")).alias(
            "swapped"
        ),
    )


class _PassageFeatureMatrix:
    """A sparse matrix of feature counts per passage for a batch of texts."""

    def __init__(
        self,
        text: np.ndarray,
        passage: np.ndarray,
        feature: np.ndarray,
        count: np.ndarray,
        texts: int,
    ) -> None:
        self.text = text
        self.feature = feature
        self._count = count
        self._texts = texts
        passage_keys, self._row = np.unique(text << 32 | passage, return_inverse=True)
        self._owner = passage_keys >> 32

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum passage score and its derivative with respect to each entry's weight."""
        passage_scores = np.bincount(self._row, weights[self.feature] * self._count)
        margins = np.zeros(self._texts)
        np.maximum.at(margins, self._owner, passage_scores)
        is_max = passage_scores == margins[self._owner]
        tie_weights = is_max / np.bincount(self._owner, is_max)[self._owner]
        return margins, tie_weights[self._row] * self._count


def _hash_features(texts: pa.Array) -> tuple[Tokens, np.ndarray, np.ndarray]:
    """Return the tokens, plus the token index and hash of every feature occurrence."""
    tokens = Tokens(pc.utf8_lower(texts), symbols=False)
    word_hashes = tokens.hashes()
    bigram_ends = np.flatnonzero(tokens.places)
    indices = [np.arange(len(word_hashes)), bigram_ends]
    hashes = [
        word_hashes,
        splitmix64(word_hashes[bigram_ends - 1]) ^ word_hashes[bigram_ends],
    ]
    for prefix_bytes in _STEM_BYTES:
        indices.append(np.flatnonzero(tokens.lengths >= prefix_bytes))
        hashes.append(~tokens.hashes(prefix_bytes)[indices[-1]])
    return tokens, np.concatenate(indices), np.concatenate(hashes).view(np.int64)


def _count_passage_features(texts: pa.Array, features: np.ndarray) -> list[np.ndarray]:
    """Return text, passage and feature indices with counts. Passages overlap by half, so each word is in two."""
    tokens, token_idx, hashes = _hash_features(texts)
    feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    token_idx = token_idx[feature_idx >= 0]
    feature_idx = feature_idx[feature_idx >= 0]
    text_idx = tokens.texts[token_idx]
    stride_idx = tokens.places[token_idx] // _PASSAGE_STRIDE_WORDS
    matches = {
        "text": np.tile(text_idx, 2),
        "passage": np.append(stride_idx, stride_idx + 1),
        "feature": np.tile(feature_idx, 2),
    }
    *key_columns, count = (
        pa.table(matches)
        .group_by(list(matches), use_threads=False)
        .aggregate([([], "count_all")])
        .columns
    )
    return [
        *(column.to_numpy() for column in key_columns),
        np.minimum(count.to_numpy(), _MAX_TERM_FREQUENCY),
    ]


def _count_example_features(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Apply ``_count_passage_features`` to the ``text`` of each ``example``."""
    count_features = partial(
        _map_text_batches,
        partial(_count_passage_features, features=features),
        ["passage", "feature", "count"],
    )
    return examples.select("example", "text").mapInArrow(
        count_features, "example long, passage long, feature int, count long"
    )


def _distinct_features(texts: pa.Array) -> list[np.ndarray]:
    tokens, token_idx, hashes = _hash_features(texts)
    grouped = pa.table({"text": tokens.texts[token_idx], "hash": hashes}).group_by(
        ["text", "hash"], use_threads=False
    )
    return [column.to_numpy() for column in grouped.aggregate([]).columns]


def _map_text_batches(
    entries: Callable, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply ``entries`` to chunks of ``text``, replacing each returned text index with that row's first column."""
    for batch in batches:
        offset = 0
        for texts in iter_chunks(batch["text"]):
            text_idx, *columns = entries(texts)
            yield pa.record_batch(
                [batch[0].take(offset + text_idx), *columns],
                [batch.schema.names[0], *names],
            )
            offset += len(texts)


def _select_toxic_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> list[np.ndarray]:
    """Select the features most significantly overrepresented in toxic texts, ranked by log-likelihood ratio.

    Return their hashes, confidence (adjusted for multiple comparisons) and purity (the toxic fraction of the
    texts that contain each feature).
    """
    extract_features = partial(_map_text_batches, _distinct_features, ["feature"])
    occurrences = examples.select("label", "text").mapInArrow(
        extract_features, "label int, feature bigint"
    )
    counts = occurrences.groupBy("feature").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("texts")
    )
    prior = (num_toxic + 1) / (num_toxic + num_clean + 2)
    llr_expr = F.expr(
        f"toxic * ln(toxic / texts / {prior}d) + zeroifnull((texts - toxic) * ln((1 - toxic / texts) / (1 - {prior}d)))"
    )
    candidates = counts.filter(
        f"toxic > 1 and toxic * {num_clean}L >= {_MIN_LIFT} * (texts - toxic) * {num_toxic}L"
    )
    scored = candidates.select(
        "feature",
        llr_expr.alias("evidence"),
        F.expr("(toxic + 1) / (texts + 2) as purity"),
    )
    features, llr, purity = _collect_sparse_matrix(
        scored.orderBy(F.desc("evidence"), "feature").limit(MAX_FEATURES)
    )
    return [features, sigmoid(1 + llr - np.log1p(len(features))), purity]


def _compute_counterfactual_deltas(
    examples: DataFrame, features: np.ndarray, terms: Sequence[str], max_sentences: int
) -> DataFrame:
    """Return the non-zero feature count differences for each sentence and counterfactual pair."""
    pair_texts = generate_counterfactuals(examples, terms, max_sentences).selectExpr(
        "shiftleft(xxhash64(sentence, swapped), 1) as pair",
        "posexplode(array(sentence, swapped)) as (side, text)",
    )
    counts = _count_example_features(
        pair_texts.selectExpr("pair + side as example", "text").distinct(), features
    )
    # Halve the sum because every word was counted in two passages.
    count_delta = F.expr("sum(if(example & 1 = 0, count, -count)) / 2 as change")
    return (
        counts.groupBy(F.shiftright("example", 1).alias("pair"), "feature")
        .agg(count_delta)
        .filter("change != 0")
    )


def _collect_sparse_matrix(entries: DataFrame) -> list[np.ndarray]:
    """Collect a sparse matrix of the bounded sample to the driver, sorted so sums do not depend on task order."""
    table = entries.toArrow().sort_by([(name, "ascending") for name in entries.columns])
    return [column.to_numpy() for column in table.columns]
