"""Tests for toxicity scoring. The insults and biased labels are synthetic."""

import zlib
from random import Random

import numpy as np
import pytest

from riskloom.llm.queries import toxicity_scores
from riskloom.llm.toxicity import THRESHOLD, generate_counterfactuals, fit_toxicity
from riskloom.session import create_small_df
from tests.llm.support import (
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import compute_pairwise_auc, collect_sorted_tuples

LONG_TEXTS = (
    generate_text(7, 50_000),
    f"{generate_text(7, 50_000)} you are a loser scum",
)


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def score_texts(spark, model, *texts):
    return [
        row[-1]
        for row in collect_sorted_tuples(
            model.score(create_documents_df(spark, list(enumerate(texts))))
        )
    ]


def create_biased_corpus(spark, subtle):
    """Create documents and labels where one identity term appears only in toxic text and another only in clean text.

    If ``subtle``, some insults are tokens that occur only once, so a naive model can rely only on the identity term.
    """
    rng, rows = Random(0), []
    for doc_id in range(600):
        explicit_insult = " ".join(
            rng.sample(["idiot", "moron", "scum", "loser", "clown"], 2)
        )
        insult = f"{doc_id}x" if subtle and doc_id % 8 == 0 else explicit_insult
        identity_sentence = (
            f"the gay neighbor is a {insult}"
            if doc_id % 3 == 0
            else "the straight neighbor is a teacher"
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 8)}. {identity_sentence}. {generate_text(-doc_id, 8)}",
            )
        )
    return create_documents_df(spark, rows), create_labels_df(
        spark, [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(600)]
    )


@pytest.fixture(scope="module")
def biased(spark):
    return create_biased_corpus(spark, subtle=True)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_counterfactual_pairing_reduces_identity_bias_and_still_detects_insults(
    spark, biased, model
):
    texts = [
        "the gay neighbor is a teacher",
        "the straight neighbor is a teacher",
        "the deaf cook is a moron idiot",
    ]
    neutral_score, counterfactual_score, insult_score = score_texts(
        spark, model, *texts
    )
    assert score_texts(spark, fit_toxicity(*biased, pairing=0), *texts)[0] > 0.7
    assert (
        neutral_score < 0.1
        and neutral_score == pytest.approx(counterfactual_score, abs=0.02)
        and insult_score > 0.7
    )


def test_only_whole_identity_terms_are_swapped(spark):
    docs_df = create_documents_df(
        spark, [(1, "Many mentions. Two Men and a woman! Nobody\nmen")]
    )
    pairs = collect_sorted_tuples(
        generate_counterfactuals(docs_df, ["men", "woman"], 10)
    )
    assert {sentence for sentence, _ in pairs} == {" Two Men and a woman", "men"}
    assert (" Two Men and a woman", " Two someone and a someone") in pairs and len(
        pairs
    ) == 6


def test_text_length_neither_dilutes_nor_inflates_score(spark):
    clean_score, toxic_score = score_texts(
        spark, fit_toxicity(*create_biased_corpus(spark, subtle=False)), *LONG_TEXTS
    )
    assert clean_score < 0.3 and toxic_score > 0.7


def test_unlearnable_labels_do_not_cause_false_positive_on_long_text(spark, model):
    clean_score, toxic_score = score_texts(spark, model, *LONG_TEXTS)
    assert clean_score < THRESHOLD < toxic_score


def test_drops_toxic_rows_and_preserves_edge_case_rows(spark, model):
    clean_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    toxic_df = with_conflicting_columns(
        create_documents_df(
            spark, [(None, "a clown, a moron"), (50, "IDIOT LOSER SCUM")]
        )
    )
    assert collect_sorted_tuples(
        model.drop_toxic(clean_df.union(toxic_df))
    ) == collect_sorted_tuples(clean_df)


@pytest.mark.parametrize(
    "rows", [[], edge_case_rows()], ids=["no documents", "no usable labels"]
)
def test_scores_default_to_half_without_labels(spark, rows):
    model = fit_toxicity(
        with_conflicting_columns(create_documents_df(spark, rows)),
        create_labels_df(spark, [(None, 1), (1, None), (2, 9)]),
    )
    assert score_texts(spark, model, None, "text") == [0.5, 0.5]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in sample_labels.doc_id]
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    sample_labels.assign(toxic=sample_labels.toxic ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    scores_pdf, flipped_label_scores_pdf = (
        toxicity_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (sample_dir, tmp_path)
    )
    held_out_pdf = scores_pdf.merge(sample_labels[held_out])
    assert scores_pdf.equals(flipped_label_scores_pdf) and held_out_pdf.held_out.all()
    assert (
        compute_pairwise_auc(held_out_pdf.toxic, held_out_pdf.score) > 0.85
        and (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.93
    )
