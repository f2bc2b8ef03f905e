"""Small test cases with hand-calculated results, independent of the reference SQL."""

import math
from datetime import datetime, timedelta

import pytest

from riskloom.plans import evaluation, exploration, monitoring
from tests.support import collect_sorted_tuples, write_tables


def write_survey_with_bmi(data_dir, *bmi_values):
    rows = [
        {"row_no": row_no, "diabetes_012": 0, "bmi": bmi}
        for row_no, bmi in enumerate(bmi_values)
    ]
    return write_tables(data_dir, survey_rows=rows)


def test_histogram_bins_are_left_closed_and_last_bin_includes_right_edge(
    spark, tmp_path
):
    bins_df = exploration.continuous_histograms(
        spark, write_survey_with_bmi(tmp_path, 10, 11.9, 12, 68, 70, None)
    )
    assert bins_df.count() == 30
    nonempty_bins = collect_sorted_tuples(
        bins_df.filter("row_count > 0"), "bin_no", "bin_start", "bin_end", "row_count"
    )
    assert nonempty_bins == [(0, 10, 12, 2), (1, 12, 14, 1), (29, 68, 70, 2)]


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark, tmp_path):
    # Q1 = 22 and Q3 = 26, so the 1.5 * IQR fences are 16 and 32.
    stats_df = exploration.box_plot_stats(
        spark, write_survey_with_bmi(tmp_path, 15, 21, 22, 23, 24, 25, 26, 32, 33)
    )
    assert collect_sorted_tuples(stats_df.filter("stage = 'raw'")) == [
        ("raw", "bmi", 22, 24, 26, 21, 32, 1, 1)
    ]


def test_kde_of_two_values_is_mean_of_two_gaussian_kernels(spark, tmp_path):
    bandwidth = math.sqrt(2) * 2**-0.2
    curve = collect_sorted_tuples(
        exploration.class_density_curves(
            spark, write_survey_with_bmi(tmp_path, 20, 22)
        ),
        "x",
        "density",
        "bandwidth",
    )
    endpoint_density = (
        (math.exp(-4.5) + math.exp(-((3 + 2 / bandwidth) ** 2) / 2))
        / 2
        / (bandwidth * math.sqrt(2 * math.pi))
    )
    assert curve[0] == pytest.approx((20 - 3 * bandwidth, endpoint_density, bandwidth))
    assert curve[199] == pytest.approx(
        (22 + 3 * bandwidth, endpoint_density, bandwidth)
    )
    assert sum(density for _, density, _ in curve) * (
        2 + 6 * bandwidth
    ) / 199 == pytest.approx(1, abs=0.002)


def test_one_vs_rest_roc_auc_returns_per_class_and_weighted_scores(spark, tmp_path):
    cases = [
        (0, [0.6, 0.3, 0.1]),
        (0, [0.2, 0.5, 0.3]),
        (1, [0.2, 0.4, 0.4]),
        (2, [0.3, 0.2, 0.5]),
    ]
    base_row = {"run_id": 1, "model_name": "m", "data_split": "test"}
    rows = [
        base_row | {"true_class": true_class, "class_probs": class_probs}
        for true_class, class_probs in cases
    ]
    (actual,) = collect_sorted_tuples(
        evaluation.roc_auc_one_vs_rest(spark, write_tables(tmp_path, model_scores=rows))
    )
    assert actual[3:] == pytest.approx(
        (4, 2.5 / 4, 2 / 3, 1, (2 * 2.5 / 4 + 2 / 3 + 1) / 4)
    )


def test_metric_push_is_visible_from_next_scrape_until_replaced(spark, tmp_path):
    def make_timestamp(offset_seconds):
        return datetime(2025, 1, 1) + timedelta(seconds=offset_seconds)

    labels = {"job_name": "job", "site": "here"}
    entry = {"metric_name": "rows", "value_text": "1"}
    push_offsets = {1: -1_000_001, 2: -19, 3: -16, 4: -5, 5: -2, 6: 1}
    pushes = [
        labels
        | {
            "push_id": push_id,
            "pushed_at": make_timestamp(push_offsets[push_id]),
            "metrics": [entry] * (push_id != 4),
        }
        for push_id in push_offsets
    ]
    history_df = monitoring.scraped_metric_history(
        spark, write_tables(tmp_path, metric_pushes=pushes)
    )
    assert collect_sorted_tuples(
        history_df, "push_id", "first_scrape", "last_scrape", "scrape_count"
    ) == [
        (1, make_timestamp(-1_000_000), make_timestamp(-20), 199_997),
        (3, make_timestamp(-15), make_timestamp(-10), 2),
        (5, make_timestamp(0), make_timestamp(0), 1),
    ]
