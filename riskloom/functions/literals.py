"""Helpers for quoting identifiers and building literals in Spark expressions."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def double_sql(value: float | None) -> str:
    """Format a double as SQL without losing precision; a bare ``0.1`` would be parsed as a decimal."""
    return "double(null)" if value is None else f"double('{float(value)!r}')"


def typed_literal(value: list | dict, schema: str) -> Column:
    """Convert a list or dict of any size to a single literal of the given DDL type."""
    return F.from_json(F.lit(json.dumps(value)), schema)
