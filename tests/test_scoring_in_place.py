"""Tests that per-symbol models are sent to the tasks that computed the features, so feature rows are not shuffled."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.columns import FOREST
from barloom.models import tasks
from barloom.operators.datasets import scaled_features
from barloom.operators.features import feature_rows
from barloom.operators.saved_models import SavedModels
from barloom.operators.series import SeriesLayout
from barloom.sources.tables import read_stored_bars
from tests.support import make_bars, day, get_executed_plan, settings, write_tables
from tests.test_saved_models import make_stump

LAYOUTS = {"whole": SeriesLayout(), "split": SeriesLayout(hot=("A", "B"), block_rows=7)}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_scoring_does_not_shuffle_feature_vectors(spark, tmp_path, layout):
    data_dir = write_tables(
        tmp_path,
        price_bars=make_bars("A", [5.0 + n % 4 for n in range(30)]),
        trained_forests=[(2, "run", "A", day(1), [make_stump(12.0, 20, 40)])],
    )
    (models,) = SavedModels(spark, data_dir).newest_trained(FOREST)
    scored_df = LAYOUTS[layout].apply(
        read_stored_bars(spark, data_dir), feature_rows, models.predict()
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        scored_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert shuffle_inputs and "features" not in " ".join(shuffle_inputs)
    assert scored_df.count() == 11


@pytest.mark.parametrize(
    ("layout", "most_broadcast"), [("whole", 2), ("split", 2), ("split", 1)]
)
def test_rows_are_scored_with_matching_model_across_arrow_batches(
    spark, monkeypatch, layout, most_broadcast
):
    df = spark.range(80).selectExpr(
        "chr(65 + id % 4) AS symbol", "id div 4 AS pos", "array(double(id)) AS x", "id"
    )
    models_df = spark.sql(
        "VALUES ('A', 2), ('C', 3), ('D', 5), ('E', 7) AS models(symbol, factor)"
    )

    def predict(model, inputs):
        return np.ravel(inputs) * model["factor"][0].as_py()

    def score_series(part, series):
        return tasks.predict_per_series(
            part, "x", models_df, predict, "predicted", series
        )

    monkeypatch.setattr(tasks, "_MAX_BROADCAST_MODELS", most_broadcast)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        predictions = sorted(
            (row.id, row.predicted)
            for row in LAYOUTS[layout].apply(df, score_series).collect()
        )
    assert predictions == [
        (n, n * (2, 0, 3, 5)[n % 4]) for n in range(80) if n % 4 != 1
    ]


def test_scoring_partition_count_scales_with_row_count(spark):
    df = spark.range(9).select(F.col("id").alias("symbol"))
    cores = spark.sparkContext.defaultParallelism
    for tasks_per_core in (2, 5):
        layout = SeriesLayout(n_rows=200_000 * cores * tasks_per_core - 1)
        assert f", {cores * tasks_per_core}), REPARTITION_BY_NUM" in get_executed_plan(
            layout.apply(df, lambda part, series: series.spread(part))
        )


def test_feature_scaling_uses_whole_stage_codegen(spark):
    df = spark.range(2).selectExpr(
        "id + 1D x", "7D y", "array(0D, 5D) feature_min", "array(4D, 5D) feature_max"
    )
    scaled_df = df.select(scaled_features(["x", "y"]).alias("scaled"))
    assert [row.scaled for row in scaled_df.collect()] == [[0.25, 2], [0.5, 2]]
    assert get_executed_plan(scaled_df).startswith("*(1) Project")
