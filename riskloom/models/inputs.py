"""Feature encoding for models trained on all columns of an arbitrary table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.functions.literals import quoted
from riskloom.functions.numeric import all_finite
from riskloom.models import estimators
from riskloom.operators.encoding import OneHotEncoding, fit_one_hot


@dataclass(frozen=True)
class InputEncoder:
    """Encodes model inputs as unscaled numeric columns followed by one-hot encoded string columns."""

    numbers: Sequence[str]
    one_hot: OneHotEncoding

    @property
    def columns(self) -> list[str]:
        """Encoded column names. These are index-based because categories may differ only by case."""
        return [
            f"_input_{index}"
            for index in range(len(self.numbers) + len(self.one_hot.names))
        ]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``columns``, keeping rows whose numeric inputs are all finite. Null and unseen categories encode as zeros."""
        numeric_cols = (F.col(quoted(name)).cast("double") for name in self.numbers)
        indicator_cols = (
            F.col(quoted(name)).eqNullSafe(category).cast("double")
            for name, categories in self.one_hot.categories.items()
            for category in categories
        )
        return rows.withColumns(
            dict(zip(self.columns, [*numeric_cols, *indicator_cols]))
        ).filter(all_finite(self.columns))

    def for_card(self) -> dict[str, Any]:
        """Return the model card metadata required by ``score_unencoded``."""
        input_order = [*self.numbers, *self.one_hot.names]
        return {
            "numbers": self.numbers,
            "categories": self.one_hot.categories,
            "input_order": input_order,
        }


def fit_input_encoder(rows: DataFrame) -> InputEncoder:
    """Fit an encoder on all numeric, boolean and string columns. Raise ``ValueError`` for any other column type."""
    numeric_cols = [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    unsupported_cols = sorted(set(rows.columns) - {*numeric_cols, *string_cols})
    if unsupported_cols:
        raise ValueError(f"the columns {unsupported_cols} are neither numbers nor text")
    return InputEncoder(numeric_cols, fit_one_hot(rows, string_cols))


def score_unencoded(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Add ``probability`` using a saved model and its encoder. Rows with null or non-finite numeric inputs are dropped."""
    model_card = estimators.read_model_card(spark, model_path)
    encoder = InputEncoder(
        model_card["numbers"], OneHotEncoding(model_card["categories"])
    )
    return (
        estimators.load(spark, model_path)
        .with_probability(encoder.encode(rows))
        .drop(*encoder.columns)
    )
