"""Tests for settings parsing and the command-line interface."""

from datetime import datetime
from pathlib import Path

import pandas as pd
import pytest

from riskloom import cli
from riskloom.settings import DEFAULTS, parse_settings


def test_example_settings_match_defaults():
    assert (
        parse_settings(
            (Path(__file__).parents[1] / "settings.example.toml").read_text()
        )
        == DEFAULTS
    )


def test_settings_override_only_specified_keys():
    settings = parse_settings("""
        now = 2024-06-01T02:00:00+02:00
        training.forest_threshold = "tuned"
        models.boosted_trees.enabled = false
        models.random_forest.trees = [10]
        """)
    assert settings.now == datetime(2024, 6, 1)
    assert settings.training.forest_threshold is None
    assert list(settings.training.grids) == [
        "logistic_regression",
        "random_forest",
        "decision_tree",
    ]
    assert settings.training.grids["random_forest"] == {
        "trees": (10,),
        "max_depth": (5, 7),
        "min_leaf": (10, 20),
    }


@pytest.mark.parametrize(
    "text",
    [
        "sed = 1",
        "training.folds = 1",
        "training.forest_threshold = 'high'",
        "models.magic.c = [1]",
        "models.decision_tree.trees = [1]",
        "models.decision_tree.max_depth = []",
    ],
)
def test_invalid_settings_raise_value_error(text):
    with pytest.raises(ValueError):
        parse_settings(text)


def test_runs_named_job_as_of_given_time(spark, odd_dir, tmp_path):
    cli.main(
        [
            "latest_job_durations",
            "--data",
            odd_dir,
            "--output",
            str(tmp_path),
            "--now",
            "2024-12-31T00:00:00",
        ]
    )
    result = pd.read_parquet(tmp_path / "results" / "latest_job_durations.parquet")
    assert result.sampled_at.max() == datetime(2024, 12, 31)


@pytest.mark.parametrize(
    "arguments, message",
    [(["tran", "--output", "x"], "no job"), (["train"], "output folder")],
)
def test_usage_errors_exit_with_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        cli.main([*arguments, "--data", "somewhere"])
    assert message in capsys.readouterr().err
