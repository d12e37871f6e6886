"""Model feature definitions shared by training, scoring, request handling and streaming."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.columns import (
    BAR_ORDER,
    DEFAULT_LAGS,
    DEFAULT_TARGET,
    FEATURES,
    OHLCV_COLUMNS,
    FeatureSet,
    get_lag_column_names,
)
from barloom.functions import indicators
from barloom.functions.values import finite_or_null
from barloom.operators.series import Series, Step

# Number of preceding bars a feature row depends on; a clean series loses this many rows to warm-up.
WARM_UP_ROWS = indicators.LONG_AVERAGE_ROWS - 1


def feature_vector(features: Sequence[str] = FEATURES) -> Column:
    """Assemble a row's features into an array, in the order that saved models expect."""
    return F.expr(f"array({', '.join(features)})")


def feature_columns(vector_col: str) -> list[Column]:
    """Unpack a feature array into named columns, inverting :func:`feature_vector`."""
    return [
        F.expr(f"{vector_col}[{index}] as {name}")
        for index, name in enumerate(FEATURES)
    ]


def nullify_non_finite_bars(bars: DataFrame) -> DataFrame:
    """Replace NaN and infinite OHLCV values with null."""
    return bars.withColumns({name: finite_or_null(name) for name in OHLCV_COLUMNS})


def _moving_averages(window: WindowSpec, target: str) -> dict[str, Column]:
    average = partial(indicators.moving_average, F.col(target), window)
    return {
        "ma5": average(indicators.SHORT_AVERAGE_ROWS),
        "ma20": average(indicators.LONG_AVERAGE_ROWS),
    }


def _lags(window: WindowSpec, target: str, lags: int) -> dict[str, Column]:
    indexed_names = enumerate(get_lag_column_names(target, lags), start=1)
    return {name: F.lag(target, offset).over(window) for offset, name in indexed_names}


def _average_gain_and_loss(window: WindowSpec) -> list[Column]:
    gain_and_loss = indicators.gain(F.col("delta")), indicators.loss(F.col("delta"))
    return [
        indicators.moving_average(column, window, indicators.RSI_ROWS)
        for column in gain_and_loss
    ]


def _add_delta(bars: DataFrame, window: WindowSpec, target: str) -> DataFrame:
    return bars.withColumn("delta", indicators.price_change(F.col(target), window))


def add_moving_averages(
    bars: DataFrame, window: WindowSpec, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``ma5`` and ``ma20``."""
    return bars.withColumns(_moving_averages(window, target))


def add_gains_and_losses(
    bars: DataFrame, window: WindowSpec, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``delta``, its ``gain`` and ``loss`` components, and their simple moving averages."""
    average_gain, average_loss = _average_gain_and_loss(window)
    return _add_delta(bars, window, target).withColumns(
        {
            "gain": indicators.gain(F.col("delta")),
            "loss": indicators.loss(F.col("delta")),
            "avg_gain": average_gain,
            "avg_loss": average_loss,
        }
    )


def add_rsi(
    bars: DataFrame, window: WindowSpec, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``rsi``."""
    rsi = indicators.relative_strength_index(*_average_gain_and_loss(window))
    return _add_delta(bars, window, target).withColumn("rsi", rsi).drop("delta")


def add_lags(
    bars: DataFrame,
    window: WindowSpec,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Add ``<target>_lag_1`` to ``<target>_lag_<lags>``."""
    return bars.withColumns(_lags(window, target, lags))


def add_volatility(
    bars: DataFrame, window: WindowSpec, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``volatility``."""
    return bars.withColumn("volatility", indicators.volatility(F.col(target), window))


def add_momentum(
    bars: DataFrame, window: WindowSpec, target: str = DEFAULT_TARGET
) -> DataFrame:
    """Add ``momentum``."""
    return bars.withColumn("momentum", indicators.momentum(F.col(target), window))


def add_indicators(
    bars: DataFrame,
    window: WindowSpec,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Add every indicator. They share one window, so Spark sorts once and makes two passes."""
    columns = {
        **_moving_averages(window, target),
        "rsi": indicators.relative_strength_index(*_average_gain_and_loss(window)),
        **_lags(window, target, lags),
        "volatility": indicators.volatility(F.col(target), window),
        "momentum": indicators.momentum(F.col(target), window),
    }
    return _add_delta(bars, window, target).withColumns(columns).drop("delta")


def is_complete(target: str = DEFAULT_TARGET, lags: int = DEFAULT_LAGS) -> Column:
    """Check whether all of a row's OHLCV values and indicators are non-null.

    A non-null ``ma20`` implies that every shorter window is complete, so Spark can prune those
    indicators from jobs that do not read them.
    """
    required_columns = (
        *OHLCV_COLUMNS,
        "ma20",
        "momentum",
        *get_lag_column_names(target, lags)[WARM_UP_ROWS:],
    )
    return F.expr(" and ".join(f"{name} is not null" for name in required_columns))


def all_rows(
    bars: DataFrame,
    series: Series,
    order: Sequence[str] = BAR_ORDER,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Step: return every bar with its position ``pos`` and its indicators, which may be null."""
    add_window_columns = partial(add_indicators, target=target, lags=lags)
    return series.rolling(
        nullify_non_finite_bars(bars),
        order,
        add_window_columns,
        max(WARM_UP_ROWS, lags),
    )


def feature_rows(
    bars: DataFrame,
    series: Series,
    order: Sequence[str] = BAR_ORDER,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Step: compute features and keep only the complete rows."""
    return all_rows(bars, series, order, target, lags).filter(is_complete(target, lags))


def nullify_non_finite_extras(bars: DataFrame, features: FeatureSet) -> DataFrame:
    """Replace NaN and infinite values in the extra columns with null. Raise ``ValueError`` if a column is missing."""
    if not set(features.extra_columns) <= set(bars.columns):
        raise ValueError(
            f"The models need columns that the bars lack: {', '.join(features.extras)}"
        )
    return bars.withColumns(
        {name: finite_or_null(name) for name in features.extra_columns}
    )


def zero_unused_extras(bars: DataFrame, features: FeatureSet) -> DataFrame:
    """Zero out extra columns not listed in a row's ``extras``. A constant feature carries no signal."""
    header_column_pairs = zip(features.extras, features.extra_columns)
    masked_columns = {
        name: F.when(F.array_contains("extras", header), F.col(name)).otherwise(0.0)
        for header, name in header_column_pairs
    }
    return bars.withColumns(masked_columns).drop("extras")


def make_feature_step(features: FeatureSet) -> Step:
    """Create a :func:`feature_rows` step for a feature set. Extra columns are the final sort tiebreakers."""

    def step(bars: DataFrame, series: Series) -> DataFrame:
        order = (*BAR_ORDER, *features.extra_columns)
        features_df = feature_rows(
            nullify_non_finite_extras(bars, features),
            series,
            order,
            features.target,
            features.lags,
        )
        return (
            features_df.dropna(subset=list(features.extra_columns))
            if features.extras
            else features_df
        )

    return step


def feature_rows_with_next_close(bars: DataFrame, series: Series) -> DataFrame:
    """Step: return :func:`feature_rows` plus ``next_close``, the next bar's close or null."""

    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        return add_indicators(
            df.withColumn("next_close", F.lead("close").over(window)), window
        )

    return series.rolling(
        nullify_non_finite_bars(bars),
        BAR_ORDER,
        add_window_columns,
        WARM_UP_ROWS,
        following=1,
    ).filter(is_complete())
