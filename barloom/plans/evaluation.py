"""Export and evaluate stored predictions, using only the latest scoring run for each model and symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_KEY
from barloom.functions.metrics import error_metrics, r2, rmse
from barloom.operators import predictions
from barloom.operators.frames import get_last_rows
from barloom.operators.predictions import LATEST_COUNT, MODEL_KEYS, PREDICTION_ORDER
from barloom.operators.series import (
    SeriesLayout,
    Step,
    make_repartition_step,
    apply_per_series,
)
from barloom.sources.csv_files import prediction_folder
from barloom.sources.folders import resolve_output_folder
from barloom.sources.tables import read_table

_ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _read_past_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_predictions")


def _get_current_predictions(past_predictions: DataFrame, *steps: Step) -> DataFrame:
    return apply_per_series(
        past_predictions, predictions.current, *steps, keys=MODEL_KEYS
    )


def _read_finite_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.filter_finite_predictions(
        _get_current_predictions(_read_past_predictions(spark, data_dir))
    )


def export_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_type: str | None = None,
) -> DataFrame:
    """Write the current predictions as CSV, optionally filtered by ``model_type``, and return the full export."""
    past_predictions = _read_past_predictions(spark, data_dir)
    if model_type is not None:
        past_predictions = past_predictions.filter(F.col("model_type") == model_type)
    current_df = _get_current_predictions(
        past_predictions, make_repartition_step(PREDICTION_ORDER)
    )
    export_folder = prediction_folder(
        f"{resolve_output_folder(spark, out_dir, 'export_predictions')}/predictions"
    )
    export_folder.write(
        current_df,
        PREDICTION_ORDER,
        replacing=past_predictions.select("model_type").distinct(),
    )
    return export_folder.read(spark)


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the actuals recorded at scoring time with the currently stored closes.

    Bars can be corrected after scoring, so prediction errors can change even if the model does not.
    """
    past_predictions = _read_past_predictions(spark, data_dir)
    bars = read_table(spark, data_dir, "price_bars")
    return predictions.align_with_bars(
        _get_current_predictions(past_predictions),
        bars,
        SeriesLayout.measure(past_predictions, BAR_KEY),
    )


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MSE, RMSE, MAE and R-squared for each model and symbol."""
    return (
        _read_finite_predictions(spark, data_dir)
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *error_metrics(),
            r2(F.col("actual"), F.col("predicted")).alias("r2"),
        )
    )


def evaluate_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute a training run's metrics from stored predictions, using the last 20% as the test split."""
    return _get_current_predictions(
        _read_past_predictions(spark, data_dir), predictions.evaluate_splits
    )


def latest_predictions(
    spark: SparkSession, data_dir: str, count: int = LATEST_COUNT
) -> DataFrame:
    """Return the latest ``count`` predictions for each model and symbol, ranked newest first."""
    latest_df = get_last_rows(
        _read_finite_predictions(spark, data_dir), MODEL_KEYS, PREDICTION_ORDER, count
    )
    return latest_df.select(*MODEL_KEYS, "recency", *PREDICTION_ORDER)


def baseline_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a naive baseline that predicts the previous close.

    ``skill`` is the relative reduction in RMSE, and is negative if the model is worse than the baseline.
    """
    bars = read_table(spark, data_dir, "price_bars")
    layout = SeriesLayout.measure(
        bars.select("symbol").union(
            _read_past_predictions(spark, data_dir).select("symbol")
        )
    )
    return (
        predictions.add_previous_close(
            _read_finite_predictions(spark, data_dir), bars, layout
        )
        .filter(F.col("previous_close").isNotNull())
        .groupBy(*MODEL_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            rmse(F.col("actual"), F.col("predicted")).alias("model_rmse"),
            rmse(F.col("actual"), F.col("previous_close")).alias("naive_rmse"),
        )
        .withColumn("skill", 1 - F.try_divide("model_rmse", "naive_rmse"))
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate absolute error quantiles by model type and year, to expose tail errors that means would hide."""
    abs_error = F.abs(F.col("actual") - F.col("predicted"))
    quantiles = F.percentile_approx(abs_error, list(_ERROR_QUANTILES.values()))
    return (
        _read_finite_predictions(spark, data_dir)
        .groupBy("model_type", F.year("ts").cast("bigint").alias("bar_year"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_ERROR_QUANTILES)
            ),
            F.max(abs_error).alias("max_error"),
        )
    )
