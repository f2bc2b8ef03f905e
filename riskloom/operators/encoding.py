"""Encode targets and string columns as numeric model inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.literals import typed_literal, quoted
from riskloom.functions.numeric import is_finite
from riskloom.functions.risk import binarize_target
from riskloom.session import collect_bounded

# Each category widens every encoded row. Higher cardinality indicates free text rather than categorical data.
MAX_CATEGORIES = 100_000


def binary_target(rows: DataFrame, target: str) -> Column:
    """Binarize the target to at risk (1) or not (0), leaving it unchanged if it has at most two classes."""
    target_col = F.col(target)
    num_classes = rows.select(target).filter(is_finite(target_col)).distinct().count()
    return binarize_target(target_col).cast("double") if num_classes > 2 else target_col


def positive_class_indicator(rows: DataFrame, target: str) -> Column:
    """Return a 0/1 indicator of the larger class if there are exactly two, otherwise of an at-risk target."""
    target_col = F.col(target)
    classes = [
        row[0]
        for row in rows.select(target).filter(is_finite(target_col)).distinct().take(3)
    ]
    return (
        (target_col == max(classes)).cast("int")
        if len(classes) == 2
        else binarize_target(target_col)
    )


def cast_numeric_strings(rows: DataFrame) -> DataFrame:
    """Cast string columns to double if all their non-null values are numeric, as needed for CSV input."""
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    casts = {name: F.col(quoted(name)).try_cast("double") for name in string_columns}
    checks = (
        F.count(cast_col) == F.count(quoted(name)) for name, cast_col in casts.items()
    )
    is_numeric = rows.agg(*checks).first() if string_columns else ()
    return rows.withColumns(dict(compress(casts.items(), is_numeric)))


@dataclass(frozen=True)
class OneHotEncoding:
    """Fitted one-hot categories for each string column, with the first in sorted order dropped."""

    categories: Mapping[str, Sequence[str]]

    @property
    def names(self) -> list[str]:
        return [
            f"{column}_{value}"
            for column, values in self.categories.items()
            for value in values
        ]

    def indicators(self) -> Column:
        """Return a 0/1 array in the order of ``names``. Null and unseen values encode as all zeros."""
        blocks = [F.array().cast("array<double>")]
        for column, values in self.categories.items():
            position, zero = self._place(column), F.lit(0.0)
            one_hot = F.array_insert(
                F.array_repeat(zero, len(values) - 1), position, 1.0
            )
            blocks.append(
                F.when(position > 0, one_hot).otherwise(
                    F.array_repeat(zero, len(values))
                )
            )
        return F.concat(*blocks)

    def set_names(self) -> Column:
        """Return the names of the indicators that are 1 in each row."""
        names = (
            F.when(self._place(column) > 0, F.concat(F.lit(f"{column}_"), column))
            for column in self.categories
        )
        return F.array_compact(F.array(*names).cast("array<string>"))

    def _place(self, column: str) -> Column:
        values = typed_literal(list(self.categories[column]), "array<string>")
        return F.array_position(values, F.col(column)).cast("int")


def fit_one_hot(rows: DataFrame, columns: Sequence[str]) -> OneHotEncoding:
    """Collect the categories of all columns in one scan. They are compared exactly and sorted by code point."""
    if not columns:
        return OneHotEncoding({})
    melted = rows.unpivot([], list(columns), "name", "value").filter(
        "value is not null"
    )
    categories = collect_bounded(
        melted.distinct(), MAX_CATEGORIES, f"categories in {', '.join(columns)}"
    )
    return OneHotEncoding(
        {
            name: sorted(row.value for row in categories if row.name == name)[1:]
            for name in columns
        }
    )
