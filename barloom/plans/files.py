"""Train and score directly from CSV files, which may have intraday timestamps and extra columns.

The data folder for these jobs contains either ``<symbol>_daily.csv`` files or ``symbol=<symbol>`` CSV partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import (
    DEFAULT_LAGS,
    DEFAULT_TARGET,
    LINEAR,
    TEST,
    TRAIN,
    FeatureSet,
)
from barloom.models.cards import ModelCard
from barloom.models.settings import (
    DEFAULT_FOREST,
    DEFAULT_NETWORK,
    ForestSettings,
    NetworkSettings,
)
from barloom.operators import datasets, fitting
from barloom.operators.datasets import TrainingSet
from barloom.operators.experiment import Experiment
from barloom.operators.frames import union_all
from barloom.operators.saved_models import Models, SavedModels, check_model_type
from barloom.operators.scoring import score_with_models
from barloom.operators.wide_files import WideBars
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.versioned import overwrite_table


def _score_files(wide_bars: WideBars, models: Models, folder: str) -> DataFrame:
    features = models.card.features
    rejected_df = wide_bars.failed
    if features.extras:
        rejected_df = materialize(
            rejected_df.union(
                wide_bars.lacking(models.table).withColumn(
                    "reason", F.lit("missing_column")
                )
            )
        )
    scoring = score_with_models(
        wide_bars.layout.lookup(
            wide_bars.bars(features, models.table), rejected_df, "left_anti"
        ),
        [models],
    )
    processed_symbols = (
        wide_bars.rows.select("symbol").union(rejected_df.select("symbol")).distinct()
    )
    empty_symbols = wide_bars.extras.join(processed_symbols, "symbol", "left_anti")
    unscored_df = union_all(
        [
            scoring.unscored,
            rejected_df,
            empty_symbols.select("symbol", F.lit("too_few_bars").alias("reason")),
        ]
    )
    replace(scoring, unscored=unscored_df.drop("model_type")).deliver(folder)
    return scoring.predictions.drop("model_type")


def train_and_score_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = DEFAULT_TARGET,
    lags: int = DEFAULT_LAGS,
    model_type: str = LINEAR,
    forest: ForestSettings = DEFAULT_FOREST,
    network: NetworkSettings = DEFAULT_NETWORK,
) -> DataFrame:
    """Clean a folder of CSV files, fit a model of ``target`` per symbol, then reload it and score every row.

    A symbol's extra numeric columns become features, regardless of their names. Each model is saved with its target,
    lags and feature list, which :func:`score_files` and the request jobs use to build its inputs.
    """
    check_model_type(model_type)
    features = FeatureSet(target, lags)
    folder = resolve_output_folder(spark, out_dir, "train_and_score_files")
    input_bars = WideBars.clean(spark, data_dir)
    input_bars.write(f"{folder}/cleaned")
    overwrite_table(input_bars.failed, f"{folder}/failed_files")

    wide_bars = WideBars.clean(spark, f"{folder}/cleaned")
    extras = materialize(wide_bars.extras)
    numeric_columns = {
        name for (name,) in extras.select(F.explode("extras")).distinct().collect()
    }
    features = replace(
        features,
        extras=tuple(name for name in wide_bars.cells if name in numeric_columns),
    )
    experiment = Experiment(
        spark, folder, card=ModelCard(features, times_of_day=True), extras=extras
    )
    has_min_train_rows = datasets.train_size("n_rows") >= datasets.MIN_TRAIN_ROWS
    training_set = TrainingSet.build(
        wide_bars.bars(features, extras),
        datasets.make_same_row_label_step(features),
        has_min_train_rows,
    )
    fit = fitting.same_row_fits(experiment, training_set, forest, network)[model_type]()
    experiment.conclude(training_set, fit.results)

    predictions = _score_files(
        wide_bars, SavedModels(spark, experiment.model_dir).load(model_type), folder
    )
    last_train_positions = training_set.train_rows.groupBy("symbol").agg(
        F.max("pos").alias("last_trained")
    )
    split = (
        F.when(F.col("pos") <= F.col("last_trained"), TRAIN)
        .otherwise(TEST)
        .alias("split")
    )
    return training_set.layout.lookup(predictions, last_train_positions).select(
        "symbol", "pos", "ts", split, "actual", "predicted"
    )


def score_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    model_type: str = LINEAR,
) -> DataFrame:
    """Clean a folder of CSV files and score them with saved models, using the features recorded at training time.

    A symbol whose files lack a column required by its model is rejected with the reason ``missing_column``.
    """
    models = SavedModels(spark, model_dir or data_dir).load(model_type)
    return _score_files(
        WideBars.clean(spark, data_dir),
        models,
        resolve_output_folder(spark, out_dir, "score_files"),
    )
