"""Generic DataFrame helpers with no price-specific logic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_last_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return the last ``limit`` rows of each group, ranked by ``recency`` (1 is the last row).

    Spark also applies the rank limit before the shuffle, so even a large group shuffles only a few rows.
    """
    recency = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    )
    last_rows_df = df.withColumn("recency", recency).filter(F.col("recency") <= limit)
    return last_rows_df.withColumn("recency", F.col("recency").cast("bigint"))
