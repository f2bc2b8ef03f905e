import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from riskloom.llm.learning import sample_labelled_documents, sigmoid
from riskloom.llm.quality import fit_network, fit_quality, fit_temperature
from riskloom.llm.queries import quality_scores
from riskloom.llm.random_indexing import learn_word_vectors, pool_word_vectors
from riskloom.llm.tokens import Tokens
from riskloom.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    edge_case_rows,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import compute_pairwise_auc, collect_sorted_tuples


def create_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def test_token_hashes_are_equal_iff_tokens_are_equal():
    texts = [*EDGE_CASE_TEXTS, "one, two!! One two!!"]
    pattern = rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\x00-\x20]+"
    expected = [regex.findall(pattern, (text or "").encode()) for text in texts]
    tokens = Tokens(pa.array(texts), symbols=True)
    expected_flat = sum(expected, [])
    assert tokens.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected_flat, tokens.hashes())))
        == len(set(expected_flat))
        == len(set(tokens.hashes()))
    )


def test_words_with_same_context_share_a_vector_regardless_of_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        list(
            enumerate(
                ["the cat sleeps", "the dog sleeps", "buy now !!", generate_text(0, 50)]
            )
        ),
    )
    vectors = learn_word_vectors(docs_df)
    means = pool_word_vectors(pa.array(["cat", "dog", "now"]), vectors)[
        :, : vectors.shape[1]
    ]
    cat_vector, dog_vector, now_vector = means / np.linalg.norm(
        means, axis=1, keepdims=True
    )
    assert cat_vector @ dog_vector == pytest.approx(1) and cat_vector @ now_vector < 0.6
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1)))


def test_pooling_does_not_truncate_long_texts():
    vectors = np.random.default_rng(0).normal(size=(997, 4)).astype(np.float32)
    texts = pa.array(["one " * 12_000, "two " * 12_000, "one " * 9000 + "two " * 3000])
    first_mean, second_mean, mixed_mean = pool_word_vectors(texts, vectors)[:, :4]
    assert mixed_mean == pytest.approx(0.75 * first_mean + 0.25 * second_mean, abs=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1000, 2))
    labels = (features.prod(axis=1) > 0).astype(int)
    network = fit_network(features[:800], labels[:800], np.ones(800), seed=0)
    assert np.mean((network.probabilities(features[800:]) > 0.5) == labels[800:]) > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 5000)
    labels = (rng.random(5000) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels, np.ones(5000)) == pytest.approx(
        3, rel=0.1
    )


def test_sample_is_capped_per_class_and_reweighted(spark):
    docs_df = create_documents_df(
        spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)]
    )
    labels_df = create_labels_df(
        spark, [(doc_id, int(doc_id >= 10)) for doc_id in range(410)]
    )
    sample = sample_labelled_documents(
        docs_df, labels_df, "quality", 80, "doc_id", "text"
    )
    assert collect_sorted_tuples(sample.rows.groupBy("label").count()) == [
        (0, 10),
        (1, 40),
    ]
    assert sample.class_weights.tolist() == [1, 10]


def test_edge_case_rows_and_labels_yield_valid_probabilities(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    labels_df = create_labels_df(
        spark,
        [
            (0, 0),
            (4, 1),
            (4, 1),
            (50, 1),
            (50, 0),
            (5, None),
            (6, 7),
            (None, 1),
            (999, 0),
        ],
    )
    scores_pdf = fit_quality(docs_df, labels_df).score(docs_df).toPandas()
    assert (
        len(scores_pdf) == len(edge_case_rows())
        and scores_pdf.score.between(0, 1).all()
    )
    assert (
        np.ptp(scores_pdf.score[scores_pdf.text.fillna("").str.strip() == ""]) < 1e-12
    )


def test_scores_default_to_half_without_training_data(spark):
    model = fit_quality(create_documents_df(spark, []), create_labels_df(spark, []))
    assert collect_sorted_tuples(
        model.score(create_documents_df(spark, [(1, "text")])), "score"
    ) == [(0.5,)]


def test_job_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, sample_labels, tmp_path
):
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in sample_labels.doc_id]
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    sample_labels.assign(quality=sample_labels.quality ^ held_out).to_parquet(
        tmp_path / "labels.parquet"
    )
    scores_pdf, flipped_label_scores_pdf = (
        quality_scores(spark, data_dir).orderBy("doc_id").toPandas()
        for data_dir in (sample_dir, tmp_path)
    )
    held_out_pdf = scores_pdf.merge(sample_labels[held_out])
    assert scores_pdf.equals(flipped_label_scores_pdf) and held_out_pdf.held_out.all()
    assert (
        compute_pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.95
        and (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.95
    )
