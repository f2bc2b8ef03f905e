"""Detect and redact personally identifiable information (PII) using weak supervision.

Permissive patterns generate candidate spans, and regex, gazetteer and context labelers vote on each one. Distinct
combinations of votes and span features are counted across the corpus. From those few thousand rows,
expectation-maximisation estimates each labeler's reliability per PII kind, and a span classifier is fitted to the
resulting soft labels. Votes, features and the classifier are row-level Spark expressions, so no text is shuffled.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal
from riskloom.llm.arrays import chunked_udf
from riskloom.llm.pii_kinds import NEGATIVE_CUES, PII_KINDS, PiiKind
from riskloom.llm.weak_supervision import (
    estimate_reliabilities,
    fit_to_soft_labels,
    compute_soft_labels,
)

THRESHOLD = 0.6

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_CANDIDATES_DDL = (
    "array<struct<kind_no int, start int, end int, value string, before string>>"
)


def regex_vote(kind: PiiKind, span: Column) -> Column:
    return _vote(span["value"].rlike(kind.typical), span["value"].rlike(kind.doubtful))


def gazetteer_vote(kind: PiiKind, span: Column) -> Column:
    lookup_key = F.lower(F.regexp_extract(span["value"], kind.entry, 1))
    return _vote(lookup_key.isin(*kind.known), lookup_key.isin(*kind.common))


def context_vote(kind: PiiKind, span: Column) -> Column:
    def is_preceded_by(cues: tuple[str, ...]) -> Column:
        gap_pattern = rf"(?:\P{{L}}+\p{{L}}+){{0,{_CONTEXT_WORDS - 1}}}\P{{L}}*$"
        return span["before"].rlike(
            rf"(?iu)(?<!\p{{L}})(?:{'|'.join(cues)}){gap_pattern}"
        )

    return _vote(is_preceded_by(kind.cues), is_preceded_by(NEGATIVE_CUES))


LABELERS = {"regex": regex_vote, "gazetteer": gazetteer_vote, "context": context_vote}


@dataclass(frozen=True)
class PiiModel:
    """Labeler ``reliabilities`` and span classifier ``weights``, with one row per kind in ``PII_KINDS``."""

    reliabilities: np.ndarray
    weights: np.ndarray

    def find(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Add a ``spans`` array with each span's ``kind``, ``start``, ``end``, ``probability`` and ``base`` flag.

        Offsets are zero-based code point positions with an exclusive end. Spans are ordered by kind, then start.
        Base spans are always kept; others must reach ``threshold`` and not overlap a base span. Null text yields
        no spans.
        """
        return docs.withColumn("spans", self._spans(docs[text], threshold))

    def redact(
        self, docs: DataFrame, threshold: float = THRESHOLD, text: str = "text"
    ) -> DataFrame:
        """Replace each span with a placeholder for its kind, such as ``[EMAIL]``.

        Overlapping spans are merged and use the first span's kind. Null text stays null.
        """
        return docs.withColumn(
            text, _mask_spans(docs[text], self._spans(docs[text], threshold))
        )

    def _spans(self, text: Column, threshold: float) -> Column:
        weights = typed_literal(self.weights.tolist(), "array<array<double>>")

        def classify_span(span: Column) -> Column:
            terms = F.zip_with(
                _features(span),
                weights[span["kind_no"]],
                lambda value, weight: value * weight,
            )
            logit = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
            return F.struct(
                F.lit([kind.name for kind in PII_KINDS])[span["kind_no"]].alias("kind"),
                span["start"].alias("start"),
                span["end"].alias("end"),
                (1 / (1 + F.exp(-logit))).alias("probability"),
                F.lit([kind.base for kind in PII_KINDS])[span["kind_no"]].alias("base"),
            )

        spans = F.transform(_candidate_spans(text), classify_span)
        return F.filter(
            spans, lambda span: span["base"] | (span["probability"] >= threshold)
        )


def fit_pii(docs: DataFrame, text: str = "text") -> PiiModel:
    """Fit a PII model to the labeler votes on every candidate span in ``docs``.

    For a kind with no candidates, all labelers get equal reliability.
    """
    # explode_outer stops Spark from evaluating the candidate UDF a second time to filter out empty arrays.
    spans_df = docs.select(
        F.explode_outer(_candidate_spans(docs[text])).alias("span")
    ).dropna()
    feature_counts_df = spans_df.groupBy(
        "span.kind_no", _features(F.col("span")).alias("features")
    ).count()
    # Safe to collect: the features are three votes and a few flags, giving at most a few thousand rows.
    rows = sorted(feature_counts_df.collect())

    num_features = len(LABELERS) + len(_span_features(F.col("span")))
    reliabilities = np.zeros((len(PII_KINDS), len(LABELERS)))
    weights = np.zeros((len(PII_KINDS), num_features))
    for kind_idx in range(len(PII_KINDS)):
        features = np.array(
            [row["features"] for row in rows if row["kind_no"] == kind_idx]
        ).reshape(-1, num_features)
        counts = np.array(
            [row["count"] for row in rows if row["kind_no"] == kind_idx], float
        )
        votes = features[:, : len(LABELERS)]
        reliabilities[kind_idx] = kind_reliabilities = estimate_reliabilities(
            votes, counts
        )
        prior = np.pad(
            np.log(kind_reliabilities / (1 - kind_reliabilities)),
            (0, num_features - len(LABELERS)),
        )
        weights[kind_idx] = fit_to_soft_labels(
            features, compute_soft_labels(votes, kind_reliabilities), counts, prior
        )
    return PiiModel(reliabilities, weights)


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _span_features(span: Column) -> list[Column]:
    """Return the non-vote classifier features: a bias term and flags for the span's format and context."""
    value = span["value"]
    left_context = span["before"]
    flags = (
        F.length(value) > 16,
        value.rlike(r"[ .-]"),
        left_context.rlike(r"[:=]\W*$"),
        left_context.rlike(r"(?:^|[.!?\n])\s*$"),
    )
    return [F.lit(1), *(flag.cast("int") for flag in flags)]


def _features(span: Column) -> Column:
    votes_by_kind = (
        F.when(
            span["kind_no"] == kind_idx,
            F.array(*(labeler(kind, span) for labeler in LABELERS.values())),
        )
        for kind_idx, kind in enumerate(PII_KINDS)
    )
    return F.concat(F.coalesce(*votes_by_kind), F.array(*_span_features(span)))


def _candidate_spans(text: Column) -> Column:
    return chunked_udf(lambda: _extract_candidates, _CANDIDATES_DDL)(text)


def _extract_candidates(texts: pa.Array) -> pa.Array:
    """Extract each text's candidate spans, ordered by kind and start offset.

    A kind's full pattern runs only on texts that match its ``trigger`` prefilter.
    """
    strings = texts.to_pylist()
    candidates: list[list[tuple]] = [[] for _ in strings]
    base_masks = [bytearray(len(text or "")) for text in strings]
    for kind_idx, kind in enumerate(PII_KINDS):
        pattern = regex.compile(kind.pattern)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, kind.trigger)
        ).to_pylist():
            text = strings[row]
            for match in pattern.finditer(text):
                start = match.start()
                end = match.end("ahead" if "ahead" in pattern.groupindex else 0)
                if kind.check and not kind.check(text[start:end]):
                    continue
                if kind.base:
                    base_masks[row][start:end] = b"\1" * (end - start)
                elif any(base_masks[row][start:end]):
                    continue
                candidates[row].append(
                    (
                        kind_idx,
                        start,
                        end,
                        text[start:end],
                        text[max(0, start - _CONTEXT_CHARS) : start],
                    )
                )
    int_fields = [(name, pa.int32()) for name in ("kind_no", "start", "end")]
    return pa.array(
        candidates,
        pa.list_(
            pa.struct([*int_fields, ("value", pa.string()), ("before", pa.string())])
        ),
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders from left to right, longest first on ties.

    Runtime is linear in the text length regardless of the number of spans. With starts and ends sorted separately,
    a span overlaps no earlier span if and only if it starts at or after the previous end. The text is sliced as
    UTF-32, whose fixed width allows seeking to an offset without a scan.
    """

    def build_masked_text(row: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            utf32_bytes = F.substring(row["wide"], 4 * start + 1, 4 * (end - start))
            # Decoding strips one leading byte-order mark, so prepend one to preserve any in the text itself.
            return F.decode(F.concat(F.lit(BOM_UTF32_BE), utf32_bytes), "UTF-32")

        def mask_span(span: Column, index: Column) -> Column:
            prev_end = row["ends"][index]
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(row["ends"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(row["spans"], mask_span), ""), suffix)

    def mask_if_has_spans(pii_spans: Column) -> Column:
        keyed_spans = F.transform(
            pii_spans,
            lambda span: F.struct(span["start"], -span["end"], span.alias("span")),
        )
        ends = F.array_prepend(F.sort_array(pii_spans["end"]), 0).alias("ends")
        row = F.struct(
            F.sort_array(keyed_spans)["span"].alias("spans"),
            ends,
            F.encode(text, "UTF-32").alias("wide"),
        )
        return F.when(
            F.size(pii_spans) > 0, F.transform(F.array(row), build_masked_text)[0]
        ).otherwise(text)

    # Bind the expression to a lambda argument so Spark evaluates it once rather than at every reference.
    return F.transform(F.array(spans), mask_if_has_spans)[0]
