"""Strict parsers for numeric strings.

A plain cast is too lenient for data quality checks: it accepts ``1d``, hexadecimal floats and stray control
characters.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional sign, decimal point and exponent as a double; return null if invalid."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def parse_metric_value(text: Column) -> Column:
    """Parse a decimal number, ``nan``, ``inf`` or ``infinity``, ignoring case and surrounding spaces."""
    trimmed = F.trim(text)
    non_finite_value = (
        F.when(trimmed.rlike(r"(?i)\A[+-]?nan\z"), math.nan)
        .when(trimmed.rlike(r"(?i)\A\+?inf(inity)?\z"), math.inf)
        .when(trimmed.rlike(r"(?i)\A-inf(inity)?\z"), -math.inf)
    )
    return F.coalesce(parse_decimal(trimmed), non_finite_value)
