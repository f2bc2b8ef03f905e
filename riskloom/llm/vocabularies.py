"""Broadcast the vocabulary files of public tokenizers to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_BYTES = 2**27


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast[bytes]:
    """Broadcast the contents of the local file at ``path``, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    vocab_path = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    if vocab_path.stat().st_size > MAX_BYTES:
        raise ValueError(f"{vocab_path} is too large to be a vocabulary")
    return spark.sparkContext.broadcast(vocab_path.read_bytes())
