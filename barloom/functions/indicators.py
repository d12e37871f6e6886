"""Technical indicators over an ordered window.

Window frames are measured in rows, not days, and end at the current row. A rolling value is null
unless its frame is full and contains no nulls.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from barloom.functions.values import finite_or_null

# Indicator window sizes, in rows.
SHORT_AVERAGE_ROWS = 5
LONG_AVERAGE_ROWS = 20
RSI_ROWS = 14
VOLATILITY_ROWS = 10
MOMENTUM_ROWS = 5

# Machine epsilon, substituted for an average loss of exactly zero to avoid division by zero.
ZERO_LOSS = 2.0**-52


def _aggregate_full_window(
    aggregate: Callable[[Column], Column], value: Column, window: WindowSpec, rows: int
) -> Column:
    # Aggregates skip nulls but propagate NaN, so mapping null to NaN avoids a non-null count per frame.
    result = aggregate(F.coalesce(value, F.lit(float("nan")))).over(
        window.rowsBetween(1 - rows, 0)
    )
    return F.when(F.row_number().over(window) >= rows, F.nanvl(result, F.lit(None)))


def moving_average(value: Column, window: WindowSpec, rows: int) -> Column:
    """Return the simple moving average of the last ``rows`` values."""
    return _aggregate_full_window(F.sum, value, window, rows) / rows


def volatility(
    price: Column, window: WindowSpec, rows: int = VOLATILITY_ROWS
) -> Column:
    """Return the rolling sample standard deviation of prices, not of returns."""
    return _aggregate_full_window(F.stddev_samp, price, window, rows)


def momentum(price: Column, window: WindowSpec, rows: int = MOMENTUM_ROWS) -> Column:
    """Return the fractional price change over ``rows`` rows, or null if the earlier price is zero."""
    return finite_or_null(F.try_divide(price, F.lag(price, rows).over(window)) - 1)


def price_change(price: Column, window: WindowSpec) -> Column:
    """Return the price difference from the previous row."""
    return price - F.lag(price).over(window)


def gain(delta: Column) -> Column:
    """Return ``delta`` if it is positive, or 0 otherwise, including when it is null."""
    return F.when(delta > 0, delta).otherwise(0.0)


def loss(delta: Column) -> Column:
    """Return the magnitude of ``delta`` if it is negative, or 0 otherwise, including when it is null."""
    return F.when(delta < 0, -delta).otherwise(0.0)


def relative_strength(average_gain: Column, average_loss: Column) -> Column:
    return average_gain / F.when(average_loss == 0, ZERO_LOSS).otherwise(average_loss)


def relative_strength_index(average_gain: Column, average_loss: Column) -> Column:
    """Return the RSI, from 0 for a period with no gains to about 100 for one with only gains."""
    return 100 - 100 / (1 + relative_strength(average_gain, average_loss))
