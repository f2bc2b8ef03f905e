"""Helpers for missing values, safe division and deterministic pseudo-random numbers."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import quoted


def finite_sql(name: str) -> str:
    """Return a SQL expression that replaces a column's non-finite values with null."""
    return f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, null)"


def is_finite(value: Column) -> Column:
    """Check for finite values: false for +/-infinity and NaN (which Spark sorts above infinity), null for null."""
    return F.abs(value) < math.inf


def all_finite(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are finite."""
    return F.expr(
        " and ".join(f"abs(double({quoted(name)})) < double('inf')" for name in columns)
    )


def all_null(columns: Sequence[str]) -> Column:
    """Check whether all the given columns are null."""
    return F.expr(f"coalesce({', '.join(map(quoted, columns))}) is null")


def nan_to_null(rows: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns. Sources apply this once, so operators only handle nulls."""
    return rows.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, null) as {quoted(name)}"
                if dtype in ("float", "double")
                else quoted(name)
            )
            for name, dtype in rows.dtypes
        )
    )


def count_if_sql(rows: DataFrame, condition: str) -> str:
    """Return a SQL expression that counts matching rows, weighted by ``copies`` if ``rows`` has that column."""
    return (
        f"sum(if({condition}, copies, 0))"
        if "copies" in rows.columns
        else f"count_if({condition})"
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's maximum, taking the first on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")


def seeded_hash(seed: int, namespace: str, *key_columns: str) -> Column:
    """Return a seeded 64-bit hash of the key columns that is stable across task retries.

    Different namespaces produce independent values.
    """
    return F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_columns)


def seeded_uniform(seed: int, namespace: str, *key_columns: str) -> Column:
    """Return a deterministic uniform sample from [0, 1)."""
    return F.shiftrightunsigned(seeded_hash(seed, namespace, *key_columns), 11) / float(
        2**53
    )
