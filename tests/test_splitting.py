"""Tests that stratified splits are exact, randomized and reproducible."""

from collections import Counter

import pytest

from riskloom.operators.splitting import with_folds, with_holdout_split
from riskloom.plans import datasets
from tests.support import run_sql, collect_sorted_tuples

CLASS_SIZES = {0: 3003, 1: 1208, 2: 3, 3: 1}


@pytest.fixture
def rows(spark):
    label_expr = "case when id < 3003 then 0 when id < 4211 then 1 when id < 4214 then 2 else 3 end as y"
    return spark.range(sum(CLASS_SIZES.values())).selectExpr("id", label_expr)


def test_holdout_samples_exact_fraction_of_each_class(rows):
    split_rows = collect_sorted_tuples(
        with_holdout_split(rows, "y", ["id"], 0.2, seed=42)
    )
    assert Counter(label for _, label, split in split_rows if split == "test") == {
        0: 601,
        1: 242,
        2: 1,
    }
    assert 0.16 < sum(split == "test" for *_, split in split_rows[:1500]) / 1500 < 0.24


def test_folds_are_balanced_within_each_class(rows):
    fold_rows = collect_sorted_tuples(with_folds(rows, "y", ["id"], 5, seed=42))
    fold_sizes = Counter(row[1:] for row in fold_rows)
    for label, size in CLASS_SIZES.items():
        assert {fold_sizes[label, fold] for fold in range(5)} == {
            size // 5,
            size // 5 + 1,
        }
    assert all(
        240 < size < 360
        for size in Counter(fold for *_, fold in fold_rows[:1500]).values()
    )


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(rows):
    baseline = collect_sorted_tuples(with_folds(rows, "y", ["id"], 3, seed=1))
    assert (
        collect_sorted_tuples(
            with_folds(rows.orderBy(-rows.id).repartition(3), "y", ["id"], 3, seed=1)
        )
        == baseline
    )
    assert collect_sorted_tuples(with_folds(rows, "y", ["id"], 3, seed=2)) != baseline


def test_holdout_rejects_high_cardinality_label_column(rows):
    with pytest.raises(ValueError, match="at most"):
        with_holdout_split(rows, "id", ["id"], 0.2, seed=42)


def test_split_jobs_include_every_labelled_patient(spark, odd_dir, empty_dir):
    labelled_sql = "select patient_id, (diabetes_012 >= 1)::int from training_rows where isfinite(diabetes_012)"
    expected = sorted(
        tuple(row.values()) for row in run_sql(labelled_sql, odd_dir).to_pylist()
    )
    for job in (datasets.stratified_holdout_split, datasets.stratified_cv_folds):
        assert (
            collect_sorted_tuples(job(spark, odd_dir), "patient_id", "true_class")
            == expected
        )
        assert job(spark, empty_dir).isEmpty()
