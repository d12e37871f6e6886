"""Tests that per-symbol scoring avoids unnecessary data movement for both models and rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from barloom.models import tasks
from barloom.models.kernels.network import tensor_shapes
from barloom.sources import folders
from tests.support import make_bars, day, get_executed_plan, settings, write_tables
from tests.test_saved_models import make_stump

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def few_models(tmp_path) -> str:
    """Return a data directory with 30 bars for a symbol with two models and 300 bars for a symbol with none."""
    return write_tables(
        tmp_path / "data",
        price_bars=[
            *make_bars("A", [5.0 + n % 4 for n in range(30)]),
            *make_bars("B", [7.0 + n % 3 for n in range(300)]),
        ],
        trained_linear=[(1, "run", "A", day(1), 0.0, [1.0] * 14)],
        trained_forests=[(2, "run", "A", day(1), [make_stump(12.0, 20, 40)])],
        model_registry=[
            ("A", model_type, 1, "run", "by_hand", day(1))
            for model_type in ("linear_regression", "random_forest")
        ],
    )


@pytest.fixture
def rows_written(spark, monkeypatch) -> list[int]:
    original_write_parquet = folders.write_parquet
    row_counts = []

    def write_and_count(df, path):
        original_write_parquet(df, path)
        row_counts.append(spark.read.schema(df.schema).parquet(path).count())

    monkeypatch.setattr(folders, "write_parquet", write_and_count)
    return row_counts


def test_model_join_avoids_extra_shuffle_by_symbol(spark):
    df = spark.range(6).selectExpr(
        "string(id % 3) AS symbol", "id AS pos", "array(double(id)) AS inputs"
    )
    models_df = spark.range(1, 4).select(
        F.col("id").cast("string").alias("symbol"), F.col("id").alias("factor")
    )

    def predict(model, inputs):
        return np.ravel(inputs) * model["factor"][0].as_py()

    with settings(spark, NO_BROADCASTS):
        scored_df = tasks.predict_per_series(
            df, "inputs", models_df, predict, "predicted"
        )
        sort_merge_joins = [
            line
            for line in get_executed_plan(scored_df).splitlines()
            if "SortMergeJoin" in line
        ]
    assert all("_part" in line for line in sort_merge_joins)
    assert {row.pos: row.predicted for row in scored_df.collect()} == {
        1: 1,
        2: 4,
        4: 4,
        5: 10,
    }
