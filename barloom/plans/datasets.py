"""Training data: splits, scalers and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.operators import datasets
from barloom.operators.datasets import TrainingSet
from barloom.operators.features import feature_columns, feature_rows
from barloom.operators.series import make_join_step, apply_per_series
from barloom.sources.folders import resolve_output_folder
from barloom.sources.tables import read_table, read_stored_bars
from barloom.sources.versioned import overwrite_table


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the earliest 80% of each symbol's feature rows to the train split and the rest to the test split.

    A random split would leak future bars into the training data.
    """
    labeled_df = apply_per_series(
        read_stored_bars(spark, data_dir), datasets.label_with_same_row_close
    )
    return labeled_df.select("symbol", "pos", "ts", "feature_no", "split", "label")


def fit_scalers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the LSTM's per-symbol min-max scalers for every feature and the close."""
    labeled_df = apply_per_series(
        read_stored_bars(spark, data_dir), feature_rows
    ).withColumn("label", F.col("close"))
    scalers = overwrite_table(
        datasets.fit_scalers(labeled_df),
        f"{resolve_output_folder(spark, out_dir, 'fit_scalers')}/saved_scalers",
    )
    return scalers.select(
        "symbol", F.inline(datasets.scaler_ranges()), F.col("n_fitted").alias("n_rows")
    )


def scale_features(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Scale the features with a saved LSTM's scalers, without clipping.

    ``close_restored`` is the scaled close after the same inverse transform that is applied to predictions.
    """
    scalers = read_table(spark, model_dir or data_dir, "saved_scalers")
    return (
        apply_per_series(
            read_stored_bars(spark, data_dir), feature_rows, make_join_step(scalers)
        )
        .withColumns(
            {
                "scaled": datasets.scaled_features(),
                "close_scaled": datasets.scale_target("close"),
            }
        )
        .withColumn("close_restored", datasets.unscale_target("close_scaled"))
        .select(
            "symbol",
            "pos",
            "ts",
            *feature_columns("scaled"),
            "close_scaled",
            "close_restored",
        )
    )


def training_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build LSTM samples: a 5x14 matrix of scaled features (``steps``), labeled with the next scaled close."""
    samples = apply_per_series(
        read_stored_bars(spark, data_dir),
        datasets.label_with_same_row_close,
        datasets.training_sequences,
    )
    return samples.selectExpr(
        "symbol", "pos", "split", "step_positions", "steps", "label_scaled as label"
    )


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the LSTM samples into one row per time step, oldest first."""
    steps = training_samples(spark, data_dir).select(
        "*", F.posexplode_outer("steps").alias("place", "scaled")
    )
    step = F.expr("bigint(place + 1) as step")
    step_pos = F.expr("step_positions[place] as step_pos")
    return steps.select(
        "symbol", "pos", step, "split", step_pos, "label", *feature_columns("scaled")
    )


def forecast_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a scaled dataset for training next-close models.

    The scalers are fitted on the train split only, to avoid data leakage, and are saved alongside the dataset.
    """
    folder = resolve_output_folder(spark, out_dir, "forecast_dataset")
    training_set = TrainingSet.build(
        read_stored_bars(spark, data_dir),
        datasets.next_close_rows,
        datasets.train_size("n_rows") > 0,
    )
    scalers = overwrite_table(
        datasets.fit_scalers(training_set.train_rows), f"{folder}/saved_scalers"
    )
    scaled_df = training_set.layout.lookup(training_set.rows, scalers).withColumn(
        "scaled", datasets.scaled_features()
    )
    dataset = scaled_df.select(
        "symbol", "pos", "ts", "split", *feature_columns("scaled"), "label"
    )
    return overwrite_table(dataset, f"{folder}/dataset")
