"""Streaming jobs for monitoring predictions and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import predictions, runs
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.versioned import Table
from barloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    update_running_totals,
    is_first_arrival,
    write_stream_to_table,
    deduplicate_stream,
    add_arrival_time,
)

_ERROR_SUMS_SCHEMA = "model_type string, month_start date, n_rows bigint, squared_error double, absolute_error double"
_CHAMPION_MODELS_SCHEMA = (
    "symbol string, last_started_at timestamp_ntz, session_id bigint, run_id string, model_type string, "
    "test_rmse double, n_sessions bigint"
)


def stream_prediction_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain monthly error metrics per model type to detect model degradation early.

    Superseded predictions are included, and duplicate rows are counted once.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_prediction_errors")
    errors_table = Table(
        spark,
        f"{folder}/monthly_errors",
        ["model_type", "month_start"],
        _ERROR_SUMS_SCHEMA,
    )

    def process_batch(batch_df: DataFrame, _: int) -> DataFrame:
        increments = batch_df.selectExpr(
            "model_type",
            "trunc(date(ts), 'month') as month_start",
            "1L as n_rows",
            "pow(actual - predicted, 2) as squared_error",
            "abs(actual - predicted) as absolute_error",
        )
        return update_running_totals(errors_table, increments)

    finite_predictions = predictions.filter_finite_predictions(
        pace.read(spark, data_dir, "past_predictions")
    )
    write_stream_to_table(
        deduplicate_stream(finite_predictions), errors_table, process_batch, pace
    )
    return errors_table.read().selectExpr(
        *errors_table.keys,
        "n_rows",
        "squared_error / n_rows as mse",
        "sqrt(squared_error / n_rows) as rmse",
        "absolute_error / n_rows as mae",
    )


def stream_best_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Track each symbol's champion model: the best run of its most recent training session.

    Streaming state retains the best run of every session, since a late run can make an old session the latest again.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_best_models")
    champions_table = Table(
        spark, f"{folder}/reigning_models", ["symbol"], _CHAMPION_MODELS_SCHEMA
    )
    sessions = (
        add_arrival_time(
            runs.filter_candidate_runs(pace.read(spark, data_dir, "training_runs"))
        )
        .groupBy(*runs.SESSION_KEYS)
        .agg(
            runs.best_run().alias("best"),
            F.max("started_at").alias("last_started_at"),
            is_first_arrival().cast("bigint").alias("n_sessions"),
        )
    )

    def process_batch(batch_df: DataFrame, _: int) -> DataFrame:
        existing_df = champions_table.read()
        updates_df = materialize(
            batch_df.select("*", "best.*").select(
                *existing_df.columns, F.lit(True).alias("is_fresh")
            )
        )
        matched_df = existing_df.join(updates_df, "symbol", "left_semi").withColumn(
            "is_fresh", F.lit(False)
        )
        ranking_key = F.struct(
            "last_started_at",
            "session_id",
            "is_fresh",
            "run_id",
            "model_type",
            "test_rmse",
        )
        return (
            updates_df.unionByName(matched_df)
            .groupBy("symbol")
            .agg(
                F.max(ranking_key).alias("claim"),
                F.sum("n_sessions").alias("n_sessions"),
            )
            .select("symbol", "claim.*", "n_sessions")
            .drop("is_fresh")
        )

    write_stream_to_table(sessions, champions_table, process_batch, pace)
    return champions_table.read().drop("last_started_at")
