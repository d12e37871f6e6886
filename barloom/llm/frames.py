"""Shared DataFrame helpers for the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.session import conf_default, get_parallelism
from barloom.sources import folders

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A key is hot if its row count exceeds both this minimum and a quarter of the average rows per task.
_MIN_HOT_KEY_ROWS = 100
_HOT_KEYS_PER_TASK = 4

_TARGET_TASK_BYTES = 64 << 20
_MAX_TASKS = 1 << 21


def get_temp_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same name."""
    temp_name = get_temp_column_name(df, "_result")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def large_literal(value: Any, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value, separators=(",", ":"))), data_type)


def document_key() -> Column:
    """Return a key that distinguishes documents even with null or duplicate IDs and sorts by ID, nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("id"),
        F.xxhash64("text").alias("content"),
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines from ``text``. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda idx: lines[idx]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        bind_once(F.split(text, "\n"), join_remaining)
    )


def save(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to a shared scratch table and clean up its upstream shuffle files."""
    with conf_default(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return folders.materialize(df)


def lookup(
    df: DataFrame,
    key: Column,
    lookup_df: DataFrame,
    output_col: str,
    weight: str | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Left join ``key`` to the first column of ``lookup_df``, adding its other columns as the struct ``output_col``.

    The struct is null for unmatched rows.

    ``weight`` enables skew handling. It names a column of a materialized ``lookup_df`` that holds the row count
    per key. Rows with hot keys then use a broadcast join and are never shuffled. At most four keys per task can
    be hot, so the broadcast size is bounded as long as the lookup rows have a fixed width.

    ``hashed`` selects a shuffle hash join regardless of size, which avoids sorting ``df``. Use it when the lookup
    table grows with the corpus but is much smaller than ``df``.
    """
    join_key = get_temp_column_name(df, "_key")
    key_col, *value_cols = lookup_df.columns
    keyed_df = df.withColumn(join_key, key)
    entries_df = lookup_df.select(
        F.col(key_col).alias(join_key), F.struct(*value_cols).alias(output_col)
    )
    right_df = entries_df.hint("shuffle_hash") if hashed else entries_df
    total_rows, max_key_rows = (
        lookup_df.agg(F.sum(weight), F.max(weight)).first() if weight else (0, 0)
    )
    hot_threshold = max(
        _MIN_HOT_KEY_ROWS,
        (total_rows or 0) / (_HOT_KEYS_PER_TASK * get_parallelism(df.sparkSession)),
    )
    if (max_key_rows or 0) <= hot_threshold:
        return keyed_df.join(right_df, join_key, "left").drop(join_key)
    hot_keys_df = F.broadcast(
        entries_df.filter(F.col(output_col)[weight] > hot_threshold)
    )
    non_skewed_df = keyed_df.join(hot_keys_df, join_key, "left_anti").join(
        right_df, join_key, "left"
    )
    return non_skewed_df.union(keyed_df.join(hot_keys_df, join_key)).drop(join_key)


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Return a deterministic, hash-based sample of at most ``max_rows`` rows for model training."""
    total_rows = df.count() if total_rows is None else total_rows
    sample_key = F.xxhash64(*df.columns) / 2.0**64 + 0.5
    # Pre-filter so that about max_rows rows remain in total rather than per task.
    return (
        df.filter(sample_key * total_rows <= 1.2 * max_rows + 50)
        .orderBy(sample_key)
        .limit(max_rows)
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count that uses all cores while keeping tasks large enough for most words to recur."""
    spark = df.sparkSession
    estimate = (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        // _TARGET_TASK_BYTES
    )
    # Spark reports a huge size for a plan that it cannot estimate.
    return (
        get_parallelism(spark)
        if estimate > _MAX_TASKS
        else max(estimate, spark.sparkContext.defaultParallelism)
    )
