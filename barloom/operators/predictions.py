"""Select the latest stored predictions, compute their error metrics and join them to bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.columns import TEST, TRAIN
from barloom.functions.metrics import split_metrics
from barloom.functions.values import finite_or_null
from barloom.operators.datasets import train_size
from barloom.operators.series import Series, SeriesLayout

MODEL_KEYS = ("symbol", "model_type")
SCORING_KEYS = (*MODEL_KEYS, "scored_at")
PREDICTION_ORDER = ("ts", "actual", "predicted")

# Number of most recent predictions that a report shows per series.
LATEST_COUNT = 10


def nullify_non_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Replace NaN and infinite ``actual`` and ``predicted`` values with null."""
    return predictions.withColumns(
        {name: finite_or_null(name) for name in ("actual", "predicted")}
    )


def filter_finite_predictions(predictions: DataFrame) -> DataFrame:
    """Keep rows where both ``actual`` and ``predicted`` are finite."""
    return predictions.filter(
        finite_or_null("actual").isNotNull() & finite_or_null("predicted").isNotNull()
    )


def current(stored: DataFrame, series: Series) -> DataFrame:
    """Step: return the deduplicated rows of the latest scoring run per (symbol, model_type) series."""
    latest_df = series.with_totals(
        series.gather(stored), {"latest": F.max("scored_at")}
    ).filter("scored_at = latest")
    return (
        nullify_non_finite_predictions(latest_df)
        .select(*MODEL_KEYS, *PREDICTION_ORDER)
        .distinct()
    )


def evaluate_splits(rows: DataFrame, series: Series) -> DataFrame:
    """Step: split each series' finite predictions chronologically and compute the five training metrics."""
    numbered_df = series.number(
        filter_finite_predictions(rows), PREDICTION_ORDER, total="n_rows"
    )
    split = F.when(F.col("pos") <= train_size("n_rows"), TRAIN).otherwise(TEST)
    return (
        numbered_df.withColumn("split", split)
        .groupBy(*series.keys)
        .agg(*split_metrics())
    )


def get_latest_closes(bars: DataFrame) -> DataFrame:
    """Return the last loaded finite close per symbol and timestamp as ``bar_close``; ties go to the higher close."""
    latest_close = F.max(F.struct("loaded_at", "close"))["close"]
    return (
        bars.filter(finite_or_null("close").isNotNull())
        .groupBy("symbol", "ts")
        .agg(latest_close.alias("bar_close"))
    )


def align_with_bars(
    predictions: DataFrame, bars: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Add the current ``bar_close``, the ``outcome`` of comparing it with ``actual``, and the ``residual``.

    ``layout`` must describe the predictions, keyed by symbol and timestamp.
    """
    outcome = (
        F.when(F.col("bar_close").isNull(), "no_bar")
        .when(F.col("actual").isNull(), "filled")
        .when(F.col("actual") == F.col("bar_close"), "same")
        .otherwise("revised")
    )
    return layout.lookup(predictions, get_latest_closes(bars), "left").select(
        *predictions.columns,
        "bar_close",
        outcome.alias("outcome"),
        (F.col("bar_close") - F.col("predicted")).alias("residual"),
    )


def add_previous_close(
    predictions: DataFrame, bars: DataFrame, layout: SeriesLayout
) -> DataFrame:
    """Add ``previous_close``, the last known close strictly before each prediction, using an as-of join.

    Predictions and closes are unioned and sorted by timestamp, with predictions first on ties.
    Forward-filling the closes then avoids a range join.
    """
    closes_df = get_latest_closes(bars).selectExpr(
        "symbol", "ts", "bar_close as previous_close", "true as is_bar"
    )
    timeline_df = predictions.withColumn("is_bar", F.lit(False)).unionByName(
        closes_df, allowMissingColumns=True
    )
    filled_df = layout.apply(
        timeline_df,
        lambda rows, series: series.carry_forward(
            rows, ["ts", "is_bar"], "previous_close"
        ),
    )
    return filled_df.filter(~F.col("is_bar")).drop("is_bar")
