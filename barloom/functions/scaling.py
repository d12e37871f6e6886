"""Min-max scaling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def span(low: Column, high: Column) -> Column:
    """Return the scaling denominator: ``high - low``, or 1 if the bounds are equal."""
    return F.when(high == low, 1.0).otherwise(high - low)


def min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Map ``low`` to 0 and ``high`` to 1. Values outside the range are not clipped."""
    return (value - low) / span(low, high)


def inverse_min_max_scale(value: Column, low: Column, high: Column) -> Column:
    """Invert :func:`min_max_scale`."""
    return value * span(low, high) + low
