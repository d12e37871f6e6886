"""Tests for skew handling: hot series are detected and split across partitions without changing results."""

import re

import pytest
from pyspark.sql import functions as F

from barloom.catalog import JOBS
from barloom.operators import responses
from barloom.operators.saved_models import SavedModels
from barloom.operators.series import SeriesLayout
from barloom.plans import datasets, evaluation, features
from barloom.sources.tables import read_table
from tests.support import assert_same_rows, get_executed_plan, settings


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame with many short series and two long ones, one of which has a constant sort key."""
    return spark.range(0, 6000, numPartitions=8).selectExpr(
        "case id % 3 when 0 then 'long' when 1 then 'copies' else string(id % 200) end as symbol",
        "if(id % 3 = 1, 0, id) as t",
        "case when id % 3 = 1 then 1 when id % 1500 < 9 then id end as x",
    )


def neighbours(part, window):
    return part.withColumns(
        {
            "sum": F.sum("t").over(window.rowsBetween(-70, 0)),
            "next": F.lead("t", 2).over(window),
        }
    )


STEPS = {
    "number": lambda part, series: series.number(part, ["x", "t"], total="n"),
    "rolling": lambda part, series: series.rolling(
        part, ["t"], neighbours, preceding=70, following=2
    ),
    "carry_forward": lambda part, series: series.carry_forward(part, ["t"], "x"),
    "with_totals": lambda part, series: series.with_totals(part, {"top": F.max("x")}),
    "lookup": lambda part, series: series.lookup(
        part, part.where("t = 3").selectExpr("symbol", "1 as y"), "left"
    ),
}


def test_only_long_series_are_hot(rows, hot_series):
    assert sorted(SeriesLayout.measure(rows).hot) == ["copies", "long"]
    assert len(SeriesLayout.measure(rows, ["symbol", "t"]).hot) == 1
    assert SeriesLayout.measure(rows.limit(0)).hot == ()


def test_sampling_detects_hot_series_with_default_settings(spark, rows):
    large_df = spark.range(900_000).selectExpr(
        "if(id % 3 = 0, 'long', string(id % 5000)) as symbol"
    )
    assert SeriesLayout.measure(large_df).hot == ("long",)
    assert SeriesLayout.measure(rows).hot == ()


@pytest.mark.parametrize("step", STEPS)
def test_splitting_hot_series_preserves_results(rows, hot_series, step):
    unsplit_df = SeriesLayout().apply(rows, STEPS[step])
    assert_same_rows(SeriesLayout.measure(rows).apply(rows, STEPS[step]), unsplit_df)


@pytest.mark.parametrize("step", STEPS)
def test_hot_series_are_split_across_partitions(spark, rows, hot_series, step):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        result_df = (
            SeriesLayout.measure(rows)
            .apply(rows, STEPS[step])
            .withColumn("task", F.spark_partition_id())
        )
        assert result_df.toPandas().groupby(["symbol", "task"]).size().max() <= 1000


def test_unskewed_features_use_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir
):
    plan = get_executed_plan(features.feature_table(spark, sample_dir))
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        2,
    )
    assert "Python" not in plan and "loaded_at" not in plan


def test_symbol_filter_is_pushed_down_to_scan(spark, odd_dir):
    plan = get_executed_plan(
        features.feature_table(spark, odd_dir).where("symbol = 'N100'")
    )
    assert "EqualTo(symbol,N100)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "clean_bars",
        "distinct_bars",
        "training_sequences",
        "evaluate_splits",
        "latest_predictions",
    ],
)
def test_steps_on_unskewed_series_share_one_shuffle(spark, tiny_dir, name):
    assert (
        get_executed_plan(JOBS[name](spark, tiny_dir)).count(
            "Exchange hashpartitioning"
        )
        == 1
    )


def test_latest_predictions_for_hot_series_are_limited_before_shuffle(
    spark, odd_dir, hot_series
):
    assert "row_number(), 10, Partial" in get_executed_plan(
        evaluation.latest_predictions(spark, odd_dir)
    )


def test_feature_windows_for_hot_series_are_computed_once(spark, odd_dir, hot_series):
    plan = (
        datasets.training_sequences(spark, odd_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    # Only the two passes over the unskewed series remain; the hot series reads its materialized feature rows.
    assert (
        sum("Window [" in line and "lag(close" in line for line in plan.splitlines())
        == 2
    )


def test_request_bodies_and_bars_are_never_shuffled_by_symbol(spark, odd_dir):
    requests_df = read_table(spark, odd_dir, "predict_requests")
    models = SavedModels(spark, odd_dir).load("linear_regression")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        execution = responses.answer_requests(requests_df, models)._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    shuffle_inputs = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: hashpartitioning\(symbol", plan
    )
    assert shuffle_inputs and not re.search("body|bars", " ".join(shuffle_inputs))
