"""Experiment tracking and model registry jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import FOREST, LSTM, SPLIT_METRICS
from barloom.functions.values import finite_or_null
from barloom.models.settings import DEFAULT_NETWORK, DEFAULT_PARAMETERS, NetworkSettings
from barloom.operators import predictions, runs
from barloom.operators.predictions import SCORING_KEYS
from barloom.operators.series import distinct, apply_per_series
from barloom.sources.folders import resolve_output_folder
from barloom.sources.tables import init_table_from_input, read_table


def _scorings_to_runs(past_predictions: DataFrame) -> DataFrame:
    metrics = apply_per_series(
        past_predictions, distinct, predictions.evaluate_splits, keys=SCORING_KEYS
    )
    parameters = [
        F.when(F.col("model_type") == model_type, runs.parameter_map(values))
        for model_type, values in DEFAULT_PARAMETERS.items()
    ]
    scoring_runs = (
        past_predictions.select(*SCORING_KEYS)
        .distinct()
        .join(metrics, list(SCORING_KEYS), "left")
    )
    runs_with_metadata = scoring_runs.withColumns(
        {
            "run_id": runs.run_id(*SCORING_KEYS),
            # Use negative IDs to avoid collisions with training session IDs, which increment from 1.
            "session_id": -1
            - F.shiftrightunsigned(F.xxhash64("symbol", "scored_at"), 1),
            "started_at": F.col("scored_at"),
            "params": F.coalesce(*parameters),
            "target_range": F.when(F.col("model_type") == LSTM, 1.0),
        }
    )
    return runs.to_run_schema(runs_with_metadata)


def log_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append past scoring runs to a copy of the experiment log for comparison with training runs.

    Returns all runs added to the copy; reruns add no duplicates. Their metrics are in price units, so an
    LSTM's ``target_range`` is 1.
    """
    run_log = init_table_from_input(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "log_runs"),
        "training_runs",
    )
    scoring_runs = _scorings_to_runs(read_table(spark, data_dir, "past_predictions"))
    run_log.add(scoring_runs.join(run_log.read(), "run_id", "left_anti"))
    appended_runs = run_log.read().join(
        read_table(spark, data_dir, "training_runs"), "run_id", "left_anti"
    )
    pairs = F.transform(
        F.sort_array(F.map_entries("params")),
        lambda pair: F.concat_ws("=", pair.key, pair.value),
    )
    params_text = F.array_join(pairs, ";").alias("params_text")
    return appended_runs.select(
        "symbol", "model_type", "started_at", "run_id", params_text, *SPLIT_METRICS
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test RMSE of the three model types for each session.

    The LSTM's RMSE is logged in scaled units, which understates its error; ``best_in_price`` is the best model type
    after converting it to price units.
    """

    def min_error(model_type: str, error: Column | str) -> Column:
        return F.min(F.when(F.col("model_type") == model_type, finite_or_null(error)))

    unscaled_rmse = F.expr("test_rmse * if(target_range = 0, 1, target_range)")
    return (
        read_table(spark, data_dir, "training_runs")
        .groupBy(*runs.SESSION_KEYS)
        .agg(
            F.count("*").alias("n_runs"),
            *(
                min_error(model_type, "test_rmse").alias(name)
                for model_type, name in runs.RMSE_COLUMNS.items()
            ),
            min_error(LSTM, unscaled_rmse).alias("lstm_rmse_price"),
        )
        .withColumn(
            "best_in_price",
            runs.best_model_type({**runs.RMSE_COLUMNS, LSTM: "lstm_rmse_price"}),
        )
    )


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run with the lowest finite test RMSE, as logged, for each session."""
    return runs.get_best_runs_per_session(read_table(spark, data_dir, "training_runs"))


def register_winners(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add each session's best run to a copy of the registry as the next version, unless already registered."""
    registry = init_table_from_input(
        spark,
        data_dir,
        resolve_output_folder(spark, out_dir, "register_winners"),
        "model_registry",
    )
    existing_entries = registry.read()
    new_entries = registry.add(
        runs.build_new_registry_entries(
            read_table(spark, data_dir, "training_runs"), existing_entries
        )
    )
    entries = existing_entries.withColumn("is_new", F.lit(False)).unionByName(
        new_entries.withColumn("is_new", F.lit(True))
    )
    return entries.drop("registered_at")


def top_features(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return each forest run's top features by importance. Arrays are sorted per row to avoid a shuffle."""
    valid_importances = F.filter(
        "importances",
        lambda entry: entry.feature.isNotNull()
        & finite_or_null(entry.importance).isNotNull(),
    )
    with_sort_key = F.transform(
        valid_importances,
        lambda entry: F.struct((-entry.importance).alias("key"), entry.alias("entry")),
    )
    return (
        read_table(spark, data_dir, "training_runs")
        .filter(F.col("model_type") == FOREST)
        .select(
            "run_id",
            "symbol",
            F.posexplode(F.slice(F.sort_array(with_sort_key)["entry"], 1, count)),
        )
        .selectExpr(
            "run_id",
            "bigint(pos + 1) as place",
            "symbol",
            "col.feature",
            "col.importance",
        )
    )


def best_epochs(
    spark: SparkSession, data_dir: str, network: NetworkSettings = DEFAULT_NETWORK
) -> DataFrame:
    """Return each LSTM run's best epoch by validation loss, whose weights were kept, and its stop reason."""
    valid_epochs = F.filter(
        "history",
        lambda entry: entry.epoch.isNotNull()
        & finite_or_null(entry.val_loss).isNotNull(),
    )
    best_entry = F.array_min(
        F.transform(
            valid_epochs,
            lambda entry: F.struct(
                entry.val_loss.alias("val_loss"), entry.epoch.alias("epoch")
            ),
        )
    )
    stop_reason = (
        F.when(F.col("best_epoch").isNull(), "diverged")
        .when(F.col("last_epoch") - F.col("best_epoch") >= network.patience, "patience")
        .when(F.col("last_epoch") >= network.max_epochs, "limit")
        .otherwise("interrupted")
    )
    return (
        read_table(spark, data_dir, "training_runs")
        .filter(F.col("model_type") == LSTM)
        .withColumns(
            {
                "last_epoch": F.array_max("history.epoch").cast("bigint"),
                "best": best_entry,
            }
        )
        .filter(F.col("last_epoch").isNotNull())
        .selectExpr(
            "run_id",
            "symbol",
            "last_epoch",
            "bigint(best.epoch) best_epoch",
            "best.val_loss best_val_loss",
        )
        .withColumn("stop_reason", stop_reason)
    )
