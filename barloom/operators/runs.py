"""Experiment tracking and the model registry: log runs, select the best ones and register them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.columns import FOREST, LINEAR, LSTM, MODEL_TYPES
from barloom.functions.values import finite_or_null
from barloom.operators.series import Series, SeriesLayout
from barloom.sources.tables import SCHEMAS

SESSION_KEYS = ("session_id", "symbol")
REGISTRY_KEYS = ("symbol", "model_type")

# RMSE column name for each model type in a side-by-side comparison.
RMSE_COLUMNS = {LINEAR: "linear_rmse", FOREST: "forest_rmse", LSTM: "lstm_rmse"}


def model_type_rank() -> Column:
    """Return the one-based position of ``model_type`` in ``MODEL_TYPES``, or 0 if it is unknown."""
    return F.array_position(F.lit(list(MODEL_TYPES)), F.col("model_type"))


def best_model_type(error_columns: Mapping[str, str]) -> Column:
    """Return the model type with the lowest error, or null if all errors are null. Ties follow ``MODEL_TYPES`` order."""

    def build_candidate(rank: int, model_type: str) -> Column:
        error = F.col(error_columns[model_type])
        candidate = F.struct(
            error.alias("error"),
            F.lit(rank).alias("rank"),
            F.lit(model_type).alias("name"),
        )
        return F.when(error.isNotNull(), candidate)

    return F.least(
        *(
            build_candidate(rank, model_type)
            for rank, model_type in enumerate(MODEL_TYPES)
        )
    )["name"]


def parameter_map(parameters: Mapping[str, str]) -> Column:
    return F.create_map(*(F.lit(item) for pair in parameters.items() for item in pair))


def run_id(*columns: str | Column) -> Column:
    """Hash the given columns into a deterministic run ID that is stable across restarts."""
    string_columns = (
        (F.col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    )
    return F.sha2(F.to_json(F.array(*string_columns)), 256)


def to_run_schema(df: DataFrame) -> DataFrame:
    """Conform a DataFrame to the ``training_runs`` schema, filling missing columns with null."""
    return df.to(StructType.fromDDL(SCHEMAS["training_runs"]))


def filter_candidate_runs(runs: DataFrame) -> DataFrame:
    """Keep runs eligible for model selection: those with a known model type and a finite test RMSE."""
    return runs.filter(
        F.col("model_type").isin(*MODEL_TYPES) & finite_or_null("test_rmse").isNotNull()
    )


def best_run() -> Column:
    """Aggregate: select the run with the lowest logged test RMSE, breaking ties by model type, start time and ID."""
    return F.min(
        F.struct(
            "test_rmse",
            model_type_rank().alias("rank"),
            "started_at",
            "run_id",
            "model_type",
        )
    )


def get_best_runs_per_session(runs: DataFrame) -> DataFrame:
    """Return the best run and the candidate count for each session and symbol."""
    return (
        filter_candidate_runs(runs)
        .groupBy(*SESSION_KEYS)
        .agg(best_run().alias("best"), F.count("*").alias("n_candidates"))
        .select(
            *SESSION_KEYS,
            "best.run_id",
            "best.model_type",
            "best.started_at",
            "best.test_rmse",
            "n_candidates",
        )
    )


def build_new_registry_entries(runs: DataFrame, registry: DataFrame) -> DataFrame:
    """Build entries for the best runs not yet registered, continuing from each model's highest version."""
    unregistered_df = get_best_runs_per_session(runs).join(
        registry.select("run_id").distinct(), "run_id", "left_anti"
    )
    max_versions_df = registry.groupBy(*REGISTRY_KEYS).agg(
        F.max("model_version").alias("greatest")
    )

    def add_version_offsets(best_runs_df: DataFrame, series: Series) -> DataFrame:
        return series.lookup(
            series.number(best_runs_df, ["started_at", "run_id"], "place"),
            max_versions_df,
            "left",
        )

    numbered_df = SeriesLayout.measure(runs, REGISTRY_KEYS).apply(
        unregistered_df, add_version_offsets
    )
    return to_registry_entries(
        numbered_df.withColumn(
            "model_version", F.coalesce("greatest", F.lit(0)) + F.col("place")
        )
    )


def to_registry_entries(versioned_runs: DataFrame) -> DataFrame:
    """Convert runs with a ``model_version`` to the registry schema, setting ``registered_at`` to the current time."""
    return versioned_runs.select(
        *REGISTRY_KEYS,
        F.col("model_version").cast("bigint"),
        "run_id",
        F.concat("model_type", F.lit("_model")).alias("artifact_path"),
        F.localtimestamp().alias("registered_at"),
    )


def get_latest_registry_entries(registry: DataFrame) -> DataFrame:
    """Return the most recently registered ``model_type`` and ``model_version`` for each symbol."""
    latest_entry = F.max(
        F.struct(
            "registered_at",
            (-model_type_rank()).alias("precedence"),
            "model_version",
            "model_type",
        )
    )
    return (
        registry.filter(F.col("model_type").isin(*MODEL_TYPES))
        .groupBy("symbol")
        .agg(latest_entry.alias("entry"))
        .select("symbol", "entry.model_type", "entry.model_version")
    )
