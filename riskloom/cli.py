"""Run any job by name: ``python -m riskloom [job] --data DIR --output DIR [--config FILE]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from riskloom.plans import (
    datasets,
    evaluation,
    experiments,
    exploration,
    ingestion,
    materialization,
    monitoring,
    prediction,
    preparation,
    retrieval,
    training,
    validation,
)
from riskloom.session import build_session
from riskloom.settings import as_utc, parse_settings
from riskloom.sources.workspace import Workspace
from riskloom.streaming import answers, features, metrics, scoring

_BATCH_MODULES = (
    ingestion,
    validation,
    preparation,
    exploration,
    retrieval,
    materialization,
    datasets,
    experiments,
    training,
    evaluation,
    prediction,
    monitoring,
)
_STREAM_MODULES = (answers, features, scoring, metrics)

# Jobs are the public functions in these modules whose signature starts with (spark, data_dir, settings).
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (*_BATCH_MODULES, *_STREAM_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:3]
    == ["spark", "data_dir", "settings"]
}

# Short aliases for the pipeline stages run by a scheduler.
PIPELINE_STAGES = {
    "all": training.prepare_and_train,
    "release": training.prepare_train_and_serve,
    "intake": ingestion.survey_folder_intake,
    "prepare": preparation.prepare_training_data,
    "train": training.train_and_register_models,
    "online-infer": materialization.materialize_and_verify_store,
    "push": materialization.push_features_online,
    "score": prediction.score_patient_requests,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save what it returns under ``results`` in the output folder, and show the first rows."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = (JOBS | PIPELINE_STAGES).get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job!r}; --help lists them")
    try:
        config_text = args.config.read_text() if args.config else ""
        settings = parse_settings(
            config_text, default_now=datetime.now(UTC).replace(microsecond=0)
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))
    output_dir = args.output or settings.output_dir
    if output_dir is None:
        parser.error("name an output folder, with --output or in the configuration")
    settings = replace(
        settings, output_dir=output_dir, now=as_utc(args.now or settings.now)
    )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = build_session(f"riskloom {job.__name__}", dict(args.conf))
    result_df = job(spark, args.data, settings)
    Workspace(spark, args.data, settings).write(
        result_df, f"results/{job.__name__}"
    ).show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    lines = [
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in (PIPELINE_STAGES | JOBS).items()
    ]
    parser = argparse.ArgumentParser(
        prog="riskloom",
        description="Prepare, train, serve and monitor diabetes risk models on Spark.",
        epilog="jobs:\n" + "\n".join(lines),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", nargs="?", default="all", help="what to run (default: all)"
    )
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument("--output", help="the folder for everything that is written")
    parser.add_argument("--config", type=Path, help="a TOML file with settings")
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the UTC time to run for (default: the clock)",
    )
    parser.add_argument(
        "--conf",
        type=_option,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark option",
    )
    return parser


def _option(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value
