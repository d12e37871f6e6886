"""Ordinary least squares regression of ``label`` on the features, for any grouping keys and group size.

Each partition reduces its rows to one small matrix factor per group, so only those summaries are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from barloom.columns import FEATURES
from barloom.models.kernels import least_squares
from barloom.models.kernels.least_squares import Summary
from barloom.session import get_parallelism

# Placeholder symbol for a model fitted across all symbols.
POOLED_SYMBOL = "*"

_SUMMARY_SCHEMA = "origin array<double>, factor array<double>"


def prediction(features: Sequence[str] = FEATURES) -> Column:
    """Build the prediction expression for feature rows with a model's ``intercept`` and ``weights`` columns."""
    return F.expr(
        " + ".join(
            [
                "intercept",
                *(f"weights[{index}] * {name}" for index, name in enumerate(features)),
            ]
        )
    )


def _merge_by_key(summaries: Iterable[tuple[tuple, Summary]]) -> dict[tuple, Summary]:
    merged: dict[tuple, Summary] = {}
    for key, summary in summaries:
        merged[key] = (
            least_squares.merge(merged[key], summary) if key in merged else summary
        )
    return merged


def _keyed_schema(df: DataFrame, keys: Sequence[str], value_ddl: str) -> StructType:
    return StructType(
        [*(df.schema[key] for key in keys), *StructType.fromDDL(value_ddl)]
    )


def summarise(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute at most one summary per group and partition. Any set of summaries can be passed to :func:`solve`."""
    keys, numeric_cols = list(keys), [*features, "label"]

    def summarise_batches(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, Summary]]:
        for batch in batches:
            matrix = batch[numeric_cols].to_numpy()
            for key, row_indices in batch.groupby(keys, sort=False).indices.items():
                yield key if len(keys) > 1 else (key,), least_squares.summarise(
                    matrix[row_indices]
                )

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if merged := _merge_by_key(summarise_batches(batches)):
            yield pd.DataFrame(
                [
                    (*key, origin, factor.ravel())
                    for key, (origin, factor) in merged.items()
                ]
            )

    schema = _keyed_schema(df, keys, _SUMMARY_SCHEMA)
    return df.select(*keys, *numeric_cols).mapInPandas(summarise_partition, schema)


def _merge_summaries(
    summaries_df: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[Summary], tuple],
    value_ddl: str,
) -> DataFrame:
    """Merge each group's summaries incrementally, then apply ``finalize`` to produce the ``value_ddl`` columns."""

    def deserialize_summaries(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[tuple[tuple, Summary]]:
        for batch in batches:
            for *key, origin, factor in batch.itertuples(index=False):
                yield tuple(key), Summary(
                    np.asarray(origin), np.reshape(factor, (-1, len(origin) + 1))
                )

    def merge_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if merged := _merge_by_key(deserialize_summaries(batches)):
            yield pd.DataFrame(
                [(*key, *finalize(summary)) for key, summary in merged.items()]
            )

    schema = _keyed_schema(summaries_df, keys, value_ddl)
    return (
        summaries_df.select(*keys, "origin", "factor")
        .repartition(*keys)
        .mapInPandas(merge_partition, schema)
    )


def solve(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Solve for the ``intercept`` and ``weights`` of each group."""
    return _merge_summaries(
        summaries_df,
        keys,
        least_squares.solve,
        "intercept double, weights array<double>",
    )


def fit_per_symbol(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit one model per symbol and return them in the ``linear_models`` schema."""
    return solve(summarise(df, ["symbol"], features), ["symbol"])


def fit_pooled(df: DataFrame) -> DataFrame:
    """Fit a single model on all rows, keyed by :data:`POOLED_SYMBOL`.

    Partition summaries are merged in a two-level tree aggregation so that no single task receives them all.
    """
    salt = F.pmod(F.xxhash64("origin"), math.isqrt(get_parallelism(df.sparkSession)))
    summaries_df = summarise(
        df.withColumn("symbol", F.lit(POOLED_SYMBOL)), ["symbol"]
    ).withColumn("bundle", salt)
    merged_df = _merge_summaries(
        summaries_df,
        ["symbol", "bundle"],
        lambda s: (s.origin, s.factor.ravel()),
        _SUMMARY_SCHEMA,
    )
    return solve(merged_df, ["symbol"])


def with_pooled_model(df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add the pooled model's 15 coefficients as ``intercept`` and ``weights`` columns, null if no model was fitted."""
    intercept, weights = model_df.select("intercept", "weights").first() or (None, None)
    return df.withColumns(
        {
            "intercept": F.lit(intercept).cast("double"),
            "weights": F.lit(weights).cast("array<double>"),
        }
    )
