"""Tests for LSTM training scheduling.

A long series is trained as a sequence of small Spark jobs. Other fits leave cores free for it and are
balanced across the remaining cores.
"""

import time
from collections import Counter

from pyspark import TaskContext

from barloom.models import lstm, tasks
from barloom.models.kernels import network as kernel
from barloom.models.settings import NetworkSettings
from barloom.session import MAX_TASK_ROWS
from tests.support import settings


def test_round_robin_balances_series_sizes_across_tasks(spark):
    df = spark.range(1, 61).selectExpr(
        "string(id) AS symbol", "id AS n_rows", "explode(sequence(1, id)) AS pos"
    )

    def fit(group):
        return {"task": TaskContext.get().partitionId(), "size": len(group)}

    assigned_df = lstm._assign_tasks_round_robin(df, 3)
    fits = tasks.fit_each(
        assigned_df, ["n_rows", "symbol"], fit, "symbol string, task int, size int"
    ).collect()
    assert sorted(row.size for row in fits) == list(range(1, 61))
    assert Counter(row.task for row in fits) == {0: 20, 1: 20, 2: 20}
    assert [sum(row.size for row in fits if row.task == task) for task in range(3)] == [
        630,
        610,
        590,
    ]


def test_epoch_over_few_blocks_runs_as_single_action_without_joins(spark, monkeypatch):
    network_settings = NetworkSettings(units=4, max_epochs=2, shuffled_batches=1)
    original_materialize = lstm.materialize
    plans = []
    samples_df = spark.range(160).selectExpr(
        "if(id < 110, 'A', 'B') AS symbol",
        "id AS pos",
        "if(id < 110, 110L, 50L) AS n_rows",
        "array(array(sin(id), cos(id)), array(cos(id), 0.5D)) AS steps",
        "sin(id + 1) AS label_scaled",
        "id % 5 = 0 AS held_out",
    )

    def record_plan_and_materialize(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df)

    expected = sorted(lstm.fit_per_symbol(samples_df, network_settings).collect())
    monkeypatch.setattr(lstm, "materialize", record_plan_and_materialize)
    with settings(spark, {MAX_TASK_ROWS.key: 32}):
        assert (
            sorted(lstm.fit_per_symbol(samples_df, network_settings).collect())
            == expected
        )
    epoch_plans = [plan for plan in plans if "advance(" in plan]
    assert len(epoch_plans) == 2 and all(
        "measure(" in plan and "Join" not in plan for plan in epoch_plans
    )


def test_short_series_reuse_cores_released_by_finished_long_series(
    spark, tmp_path, monkeypatch
):
    network_settings = NetworkSettings(units=4, max_epochs=1, shuffled_batches=1)
    n_cores = spark.sparkContext.defaultParallelism
    samples_df = spark.range(40 + 40 * n_cores).selectExpr(
        "if(id < 40, 'LONG', string(id div 5)) AS symbol",
        "id AS pos",
        "if(id < 40, 40L, 5L) AS n_rows",
        "array(array(sin(id), cos(id)), array(cos(id), 0.5D)) AS steps",
        "sin(id + 1) AS label_scaled",
        "id % 5 = 0 AS held_out",
    )
    expected = sorted(lstm.fit_per_symbol(samples_df, network_settings).collect())
    original_fit_in_task = lstm._fit_in_task

    def fit_once_all_cores_are_busy(rows, settings):
        (tmp_path / str(TaskContext.get().taskAttemptId())).touch()
        deadline = time.monotonic() + 90
        while len(list(tmp_path.iterdir())) < n_cores:
            assert time.monotonic() < deadline
            time.sleep(0.1)
        return original_fit_in_task(rows, settings)

    monkeypatch.setattr(lstm, "_fit_in_task", fit_once_all_cores_are_busy)
    with settings(spark, {MAX_TASK_ROWS.key: 32}):
        assert (
            sorted(lstm.fit_per_symbol(samples_df, network_settings).collect())
            == expected
        )


def test_buffers_are_reused_across_epochs(spark, monkeypatch):
    columns = (
        "array(array(sin(id))) AS steps",
        "cos(id) AS label_scaled",
        "id % 5 = 0 AS held_out",
        "id AS lot",
    )
    samples = spark.range(50).selectExpr(*columns).toArrow()
    layer_cls = kernel._Layer
    created_layers = []
    monkeypatch.setattr(
        kernel,
        "_Layer",
        lambda *args: created_layers.append(layer_cls(*args)) or created_layers[-1],
    )

    def count_layer_allocations(epochs: int) -> int:
        created_layers.clear()
        assert (
            len(
                lstm._fit_in_task(samples, NetworkSettings(units=4, max_epochs=epochs))[
                    "loss"
                ]
            )
            == epochs
        )
        return len(created_layers)

    assert count_layer_allocations(6) == count_layer_allocations(1)
