"""Compute technical indicators and the feature table from stored bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import (
    BAR_ORDER,
    DEFAULT_LAGS,
    DEFAULT_TARGET,
    FEATURE_TABLE_COLUMNS,
    FeatureSet,
    get_indicator_column_names,
    get_lag_column_names,
)
from barloom.operators import features
from barloom.operators.feature_store import FeatureStore
from barloom.operators.series import WindowStep, apply_per_series
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.tables import read_table, read_stored_bars
from barloom.sources.versioned import Table


def feature_table(
    spark: SparkSession,
    data_dir: str,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
) -> DataFrame:
    """Compute the model input table: each bar with its rolling indicators.

    Bars with incomplete features are dropped, including the first 19 warm-up rows of a clean series.
    """
    features_df = apply_per_series(
        read_stored_bars(spark, data_dir),
        features.make_feature_step(FeatureSet(target, lags)),
    )
    return features_df.select(
        "symbol", "pos", *BAR_ORDER, *get_indicator_column_names(target, lags)
    )


def _compute_per_bar(
    spark: SparkSession, data_dir: str, window_step: WindowStep, *columns: str
) -> DataFrame:
    bars = features.nullify_non_finite_bars(read_stored_bars(spark, data_dir))
    indicators_df = apply_per_series(
        bars,
        lambda df, series: series.rolling(
            df, BAR_ORDER, window_step, features.WARM_UP_ROWS
        ),
    )
    return indicators_df.select("symbol", "pos", "ts", *columns)


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-row and 20-row moving averages of the close for each bar."""
    return _compute_per_bar(
        spark, data_dir, features.add_moving_averages, "close", "ma5", "ma20"
    )


def gains_and_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bar's change in close into gain and loss, and compute their 14-row moving averages."""
    columns = "delta", "gain", "loss", "avg_gain", "avg_loss"
    return _compute_per_bar(spark, data_dir, features.add_gains_and_losses, *columns)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-row relative strength index (RSI) of the close for each bar."""
    return _compute_per_bar(spark, data_dir, features.add_rsi, "rsi")


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's five previous closes as lag columns."""
    return _compute_per_bar(
        spark, data_dir, features.add_lags, "close", *get_lag_column_names()
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-row rolling sample standard deviation of the close for each bar."""
    return _compute_per_bar(spark, data_dir, features.add_volatility, "volatility")


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-row fractional change in close for each bar."""
    return _compute_per_bar(spark, data_dir, features.add_momentum, "momentum")


def _midnight(day: date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def update_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update a stored feature table with the latest load.

    Returns the rows whose features depend on a bar from the latest load date. That date, and any earlier one whose
    bar count has changed, is reconciled with the store bar by bar, so partial, late and duplicate loads are safe.
    A new table is initialized from the bars loaded before the latest load date.
    """
    folder = resolve_output_folder(spark, out_dir, "update_features")
    store = FeatureStore(spark, f"{folder}/features")
    bars = read_table(spark, data_dir, "price_bars")
    applied_loads = Table(
        spark, f"{folder}/applied_loads", schema="day date, n_bars bigint"
    )
    loads = materialize(
        bars.groupBy(F.to_date("loaded_at").alias("day")).agg(
            F.count("*").alias("n_bars")
        )
    )
    load_counts, applied_counts = dict(loads.collect()), dict(
        applied_loads.read().collect()
    )
    latest_day = max(load_counts, default=date.max)
    if store.table.latest_version() is None:
        store.apply(bars.filter(F.col("loaded_at") < _midnight(latest_day)))
        applied_counts = load_counts
    first_pending_day = min(
        [
            latest_day,
            *(
                day
                for day in load_counts
                if load_counts[day] != applied_counts.get(day)
            ),
        ]
    )
    missing_bars = materialize(store.missing(bars, _midnight(first_pending_day)))
    if not missing_bars.isEmpty():
        store.apply(missing_bars)
    applied_loads.replace(loads)
    changed_df = store.table.read().filter(
        (F.col("changed_at") >= _midnight(latest_day)) & features.is_complete()
    )
    return changed_df.select(
        *FEATURE_TABLE_COLUMNS,
        (F.col("loaded_at") >= _midnight(latest_day)).alias("is_new_bar"),
    )
