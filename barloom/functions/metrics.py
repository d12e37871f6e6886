"""Error metrics as aggregate expressions, so any grouping computes them in one pass with partial aggregation.

Rows with a null actual or predicted value are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barloom.columns import TEST, TRAIN


def mse(actual: Column, predicted: Column) -> Column:
    return F.avg(F.pow(actual - predicted, 2))


def rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(mse(actual, predicted))


def mae(actual: Column, predicted: Column) -> Column:
    return F.avg(F.abs(actual - predicted))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, which unlike ``regr_r2`` may be negative.

    It is null for fewer than two rows. If all actuals are equal it is 1 for a perfect fit, else 0.
    """
    actual = F.when(predicted.isNotNull(), actual)
    mean_squared_error = mse(actual, predicted)
    return (
        F.when(F.count(actual) < 2, None)
        .when(F.min(actual) == F.max(actual), (mean_squared_error == 0).cast("double"))
        .otherwise(1 - F.try_divide(mean_squared_error, F.var_pop(actual)))
    )


def mask_to_split(split: str, column: str) -> Column:
    """Return the column's value for rows in ``split``, and null for all other rows."""
    return F.when(F.col("split") == split, F.col(column))


def error_metrics() -> list[Column]:
    """Return ``mse``, ``rmse`` and ``mae`` aggregates over the ``actual`` and ``predicted`` columns."""
    columns = F.col("actual"), F.col("predicted")
    return [
        mse(*columns).alias("mse"),
        rmse(*columns).alias("rmse"),
        mae(*columns).alias("mae"),
    ]


def split_metrics() -> list[Column]:
    """Return the train and test row counts and the five metrics that every training run reports."""
    train = mask_to_split(TRAIN, "actual"), F.col("predicted")
    test = mask_to_split(TEST, "actual"), F.col("predicted")
    return [
        F.count(train[0]).alias("n_train"),
        F.count(test[0]).alias("n_test"),
        rmse(*train).alias("train_rmse"),
        rmse(*test).alias("test_rmse"),
        mae(*train).alias("train_mae"),
        mae(*test).alias("test_mae"),
        r2(*test).alias("test_r2"),
    ]
