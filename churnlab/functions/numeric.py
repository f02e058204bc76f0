"""Numeric helpers whose results are reproducible across engines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(x: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimals with halves to even (``rint`` on the scaled value)."""
    scale = float(10 ** digits)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null.

    Both sides are cast to double first so the result is one IEEE division of
    exactly represented counts, identical in every engine.
    """
    return F.when(denominator > 0, numerator.cast("double") / denominator.cast("double"))
