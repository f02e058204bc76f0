"""What counts as a missing or unusable value.

A value is missing when it is null, or NaN in a floating column. Empty strings,
the text 'NaN', infinity and negative numbers are values. ``isnan`` is applied
only to floating columns: on text it would be a cast error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlab.schema import is_float


def is_missing(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if is_float(field):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_finite_number(field: T.StructField) -> Column:
    """True for a present, finite value (non-floating columns only need presence)."""
    c = F.col(f"`{field.name}`")
    if is_float(field):
        return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
    return c.isNotNull()


def is_usable_value(field: T.StructField, finite: bool) -> Column:
    """Present (and, when ``finite``, finite) value of one column."""
    return is_finite_number(field) if finite else ~is_missing(field)
