"""Tests for training with the same row's close as the target: model invariants and persisted job outputs."""

import time
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from barloom.columns import FEATURES
from barloom.models import lstm
from barloom.models.settings import ForestSettings, NetworkSettings
from barloom.plans import bars
from barloom.session import MAX_TASK_ROWS
from barloom.sources.tables import read_table
from tests import brute_force
from tests.support import (
    query_duckdb,
    settings,
)

SMALL_FOREST = ForestSettings(n_trees=8, max_depth=6)
SMALL_NETWORK = NetworkSettings(units=8, learning_rate=0.01, max_epochs=6, patience=2)

LEAKAGE_WEIGHTS = (
    {f"w_{name}": 0 for name in FEATURES}
    | {"w_ma5": 5}
    | {f"w_close_lag_{lag}": -1 for lag in range(1, 5)}
)
PREDICTION_COLUMNS = "symbol", "pos", "actual", "predicted"


def rmse(predictions: pd.DataFrame) -> float:
    return brute_force.compute_error_metrics(predictions.actual, predictions.predicted)[
        1
    ]


def query_series_readiness(data_dir: str) -> pd.DataFrame:
    return (
        query_duckdb(data_dir, "series_readiness")
        .to_pandas()
        .set_index("symbol")
        .sort_index()
    )


def test_held_out_samples_add_no_materializations_for_long_series(spark, monkeypatch):
    network = replace(SMALL_NETWORK, max_epochs=1, shuffled_batches=1)
    materialize = lstm.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        lstm, "materialize", lambda df: materialized_dfs.append(df) or materialize(df)
    )

    def count_materializations(n_held_out: int) -> int:
        materialized_dfs.clear()
        samples = spark.range(40 + n_held_out).selectExpr(
            "'A' AS symbol",
            "id AS pos",
            f"{40 + n_held_out}L AS n_rows",
            "array(array(sin(id), cos(id)), array(cos(id), 0.5D)) AS steps",
            "sin(id + 1) AS label_scaled",
            "id >= 40 AS held_out",
        )
        expected = lstm.fit_per_symbol(samples, network).collect()
        with settings(spark, {MAX_TASK_ROWS.key: 32}):
            assert lstm.fit_per_symbol(samples, network).collect() == expected
        return len(materialized_dfs)

    assert count_materializations(150) == count_materializations(10)


def test_short_and_long_series_train_concurrently(spark, tmp_path, monkeypatch):
    network = replace(SMALL_NETWORK, max_epochs=1, shuffled_batches=1)
    marker_file = tmp_path / "short_series_started"
    samples = spark.range(70).selectExpr(
        "if(id < 50, 'LONG', 'SHORT') AS symbol",
        "id AS pos",
        "if(id < 50, 50L, 20L) AS n_rows",
        "array(array(sin(id), cos(id)), array(cos(id), 0.5D)) AS steps",
        "sin(id + 1) AS label_scaled",
        "id % 5 = 0 AS held_out",
    )
    expected = sorted(lstm.fit_per_symbol(samples, network).collect())
    fit_in_task = lstm._fit_in_task
    fit_in_blocks = lstm._fit_in_blocks

    def wait_for_marker_then_fit(*args):
        deadline = time.monotonic() + 90
        while not marker_file.exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return fit_in_blocks(*args)

    monkeypatch.setattr(
        lstm,
        "_fit_in_task",
        lambda rows, settings: marker_file.touch() or fit_in_task(rows, settings),
    )
    monkeypatch.setattr(lstm, "_fit_in_blocks", wait_for_marker_then_fit)
    with settings(spark, {MAX_TASK_ROWS.key: 32}):
        assert sorted(lstm.fit_per_symbol(samples, network).collect()) == expected


def test_long_series_is_materialized_as_one_row_per_block(spark, monkeypatch):
    network = replace(SMALL_NETWORK, max_epochs=1, shuffled_batches=1)
    materialize = lstm.materialize
    materialized_dfs = []
    monkeypatch.setattr(
        lstm,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    samples = spark.range(60).selectExpr(
        "'A' AS symbol",
        "id AS pos",
        "60L AS n_rows",
        "array(array(sin(id), cos(id), 1D), array(cos(id), 0.5D, 0D)) AS steps",
        "sin(id + 1) AS label_scaled",
        "id >= 48 AS held_out",
    )
    expected = lstm.fit_per_symbol(samples, network).collect()
    with settings(spark, {MAX_TASK_ROWS.key: 32}):
        assert lstm.fit_per_symbol(samples, network).collect() == expected
    assert [df.count() for df in materialized_dfs if "steps" in df.columns] == [3]


def test_pooled_network_stops_training_at_max_epochs(spark, monkeypatch):
    run_pass, epochs = lstm._run_pass, []

    def run_pass_spy(shards, weights, network, epoch):
        epochs.append(epoch)
        return run_pass(shards, weights, network, epoch)

    monkeypatch.setattr(lstm, "_run_pass", run_pass_spy)
    samples = spark.range(20).selectExpr(
        "'A' AS symbol",
        "id AS pos",
        f"array_repeat(array_repeat(sin(id), {len(FEATURES)}), 5) AS steps",
        "sin(id + 1) AS label_scaled",
        "id >= 16 AS held_out",
    )
    assert (
        len(
            lstm.fit_on_cluster(samples, replace(SMALL_NETWORK, max_epochs=2))[
                "val_loss"
            ]
        )
        == 2
    )
    assert [epoch for epoch in epochs if epoch] == [1, 2]
