"""Helpers for fitting and scoring per-symbol models with NumPy on bounded-size groups of rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import TYPE_CHECKING, Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructField, StructType

from barloom.session import MAX_TASK_ROWS, get_parallelism

# This entire module is shipped to executors, so it avoids runtime imports that depend on the session's directories.
if TYPE_CHECKING:
    from barloom.operators.series import Series

# Training cost is highly skewed, so each core gets several small tasks instead of one large one.
_FIT_TASKS_PER_CORE = 4

# Row threshold for using a single shard, and the maximum rows per shard (capped because shards are cached).
_SINGLE_SHARD_ROWS = 4_000
_MAX_SHARD_ROWS = 1_000_000

# Maximum model replicas per explode; models of very long series are replicated in two steps.
_MODEL_COPIES = 512

# Maximum number of hot (skewed) series whose models are broadcast.
_MAX_BROADCAST_MODELS = 16

# Maximum number of values in a model shared by all symbols, since it is broadcast to every executor.
MAX_SHARED_MODEL_NUMBERS = 50_000_000

_DOUBLE_TYPE = DoubleType()

PredictFn = Callable[[pa.Table, np.ndarray], np.ndarray | pa.Array]


def as_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, adding one axis per nesting level of equal-length lists."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    shape = [len(values)]
    while pa.types.is_list(values.type):
        shape.append(len(values[0]))
        values = values.flatten()
    return values.to_numpy(zero_copy_only=False).reshape(shape)


def as_arrow(rows: Sequence[Mapping[str, Any]], schema: pa.Schema) -> pa.Table:
    return pa.table({name: [row[name] for row in rows] for name in schema.names}).cast(
        schema
    )


def create_model_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from the rows of one fitted model."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        as_arrow(rows, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def collect_shared_model(model: DataFrame, values_per_row: Column) -> pa.Table:
    """Collect a model shared by all symbols after checking that it is non-empty and small enough to broadcast."""
    n_values = model.agg(F.sum(values_per_row)).first()[0]
    if not n_values:
        raise ValueError("The saved model is empty")
    if n_values > MAX_SHARED_MODEL_NUMBERS:
        raise ValueError(
            f"A shared model may hold {MAX_SHARED_MODEL_NUMBERS} numbers, but this has {n_values}"
        )
    return model.toArrow()


def shard_count(n_rows: int) -> int:
    """Return the number of shards to use for distributed training.

    Each shard shuffles a full set of model parameters on every pass, so shard size grows along with shard
    count. The count is independent of cluster size, so the fitted model is too.
    """
    target_shards = max(
        1, math.sqrt(n_rows / _SINGLE_SHARD_ROWS), n_rows / _MAX_SHARD_ROWS
    )
    return 2 ** math.ceil(math.log2(target_shards))


def fit_each(
    rows: DataFrame,
    keys: Sequence[str],
    fit: Callable[[pa.Table], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Fit a model per group of ``keys`` and return one row each. Every group must fit in a single task.

    The first key holds the group size and is used to schedule the largest groups first. Existing ``_task``
    assignments are preserved.
    """
    spark = rows.sparkSession
    model_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(model_schema)

    def fit_group(group: pa.Table) -> pa.Table:
        return as_arrow(
            [{"symbol": group["symbol"][0].as_py(), **fit(group)}], arrow_schema
        )

    if "_task" in rows.columns:
        return rows.groupBy("_task", *keys).applyInArrow(fit_group, model_schema)
    n_tasks = max(
        _FIT_TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        get_parallelism(spark),
    )
    partitioned = rows.repartitionByRange(n_tasks, F.desc(keys[0]), *keys[1:])
    return partitioned.groupBy(*keys).applyInArrow(fit_group, model_schema)


def replicate_models_per_block(models: DataFrame, blocks: DataFrame) -> DataFrame:
    """Replicate each symbol's model for every block from 0 through its maximum ``_part``."""
    last_blocks = blocks.groupBy("symbol").agg(F.max("_part").alias("_last"))
    run_start = F.explode(F.sequence(F.lit(0), "_last", F.lit(_MODEL_COPIES)))
    single_run, multi_run = (
        models.join(last_blocks.where(condition), "symbol").withColumn(
            "_first", run_start
        )
        for condition in (
            F.col("_last") < _MODEL_COPIES,
            F.col("_last") >= _MODEL_COPIES,
        )
    )
    block_ids = F.sequence(
        "_first", F.least("_last", F.col("_first") + _MODEL_COPIES - 1)
    )
    repartitioned = multi_run.repartition(
        get_parallelism(models.sparkSession), "symbol", "_first"
    )
    return single_run.unionByName(repartitioned).withColumn(
        "_part", F.explode(block_ids)
    )


def _assign_models_to_blocks(models: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return each symbol's model once per non-empty block (``_part``).

    Models are larger than the rows they score, so they are shuffled only once, on the cogroup keys. Only the few
    series that extend past their first block need replicas.
    """
    block_ids = blocks.groupBy("symbol").agg(F.collect_set("_part").alias("_parts"))
    block_keys = block_ids.select("symbol", F.explode("_parts").alias("_part"))
    extra_blocks = block_keys.where("_part > 0").groupBy(
        "symbol", F.expr(f"_part div {_MODEL_COPIES}").alias("_run")
    )
    replicas = (
        models.join(
            F.broadcast(extra_blocks.agg(F.collect_list("_part").alias("_parts"))),
            "symbol",
        )
        .repartition(get_parallelism(models.sparkSession), "symbol", "_run")
        .select(*models.columns, F.explode("_parts").alias("_part"))
    )
    return replicas.unionByName(models.withColumn("_part", F.lit(0))).join(
        block_keys, ["symbol", "_part"]
    )


def _predict_streaming(
    rows: DataFrame, input_col: str, predict: PredictFn, output_field: StructField
) -> DataFrame:
    """Score rows batch by batch. The first row of each contiguous segment of a series must contain its ``_model``."""
    passthrough = rows.drop(input_col, "_model").schema.toNullable()
    arrow_type = to_arrow_type(output_field.dataType)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbol = model = None
        for batch in filter(len, batches):
            starts = np.flatnonzero(as_numpy(batch["_model"].is_valid())).tolist()
            predictions = []
            for start, stop in pairwise(sorted({0, *starts, len(batch)})):
                segment = batch.slice(start, stop - start)
                if segment["_model"][0].is_valid:
                    symbol = segment["symbol"][0].as_py()
                    model = pa.Table.from_struct_array(segment["_model"][:1])
                if segment["symbol"].unique().to_pylist() != [symbol]:
                    raise RuntimeError(
                        "The rows of a series did not follow their model"
                    )
                predictions.append(
                    pa.array(predict(model, as_numpy(segment[input_col])), arrow_type)
                )
            yield batch.select(passthrough.names).append_column(
                output_field.name, pa.concat_arrays(predictions)
            )

    return rows.mapInArrow(predict_batches, StructType([*passthrough, output_field]))


def predict_per_series(
    rows: DataFrame,
    input_col: str,
    models: DataFrame,
    predict: PredictFn,
    output_col: str,
    series: Series | None = None,
    position: str = "pos",
    output_type: DataType = _DOUBLE_TYPE,
) -> DataFrame:
    """Replace ``input_col`` with predictions in ``output_col`` for symbols that have a model.

    Long series are scored in blocks. A per-series step passes its ``series`` and the ``position`` column of its last
    window. The models are then joined to the rows in place, which avoids shuffling the wide input column.
    """
    output_field = StructField(output_col, output_type)
    arrow_type = to_arrow_type(output_type)
    if series is not None and series.n_hot <= _MAX_BROADCAST_MODELS:
        packed = models.select(
            "symbol", F.struct(*models.drop("symbol").columns).alias("_model")
        )
        return _predict_streaming(
            series.lookup_once(rows, packed, "_model", position),
            input_col,
            predict,
            output_field,
        )
    blocks = rows.withColumn(
        "_part", F.expr(f"pos div {MAX_TASK_ROWS.get(rows.sparkSession)}")
    )
    passthrough = rows.drop(input_col).schema.toNullable()

    def predict_block(block: pa.Table, model: pa.Table) -> pa.Table:
        predictions = (
            predict(model, as_numpy(block[input_col]))
            if len(model) and len(block)
            else []
        )
        return (
            block.select(passthrough.names)
            .slice(0, len(predictions))
            .append_column(output_col, pa.array(predictions, arrow_type))
        )

    return (
        blocks.groupBy("symbol", "_part")
        .cogroup(_assign_models_to_blocks(models, blocks).groupBy("symbol", "_part"))
        .applyInArrow(predict_block, StructType([*passthrough, output_field]))
    )


def group_model_versions(models: DataFrame, series: Series) -> DataFrame:
    """Collect each symbol's models into a small ``versions`` array, co-partitioned with the rows to score."""
    version = F.struct(*models.drop("symbol").columns)
    return (
        series.spread(series.narrow(models))
        .groupBy("symbol")
        .agg(F.collect_list(version).alias("versions"))
    )


def predict_versions(
    rows: DataFrame,
    input_col: str,
    models: DataFrame,
    predict: PredictFn,
    series: Series,
    position: str = "pos",
) -> DataFrame:
    """Run :func:`predict_per_series` with a small number of model versions per symbol.

    Return one row per input row and ``model_id``, with a ``predicted`` column.
    """
    result_schema = StructType.fromDDL("model_id bigint, predicted double")
    fields = list(to_arrow_schema(result_schema))

    def predict_all(model_group: pa.Table, inputs: np.ndarray) -> pa.Array:
        versions = pa.Table.from_struct_array(model_group["versions"][0].values)
        predictions = np.column_stack(
            [predict(versions.slice(i, 1), inputs) for i in range(len(versions))]
        )
        model_ids = np.tile(as_numpy(versions["model_id"]), len(inputs))
        results = pa.StructArray.from_arrays(
            [model_ids, predictions.ravel()], fields=fields
        )
        return pa.ListArray.from_arrays(
            np.arange(len(inputs) + 1, dtype=np.int32) * len(versions), results
        )

    model_groups = group_model_versions(models, series)
    scored = predict_per_series(
        rows,
        input_col,
        model_groups,
        predict_all,
        "_answers",
        series,
        position,
        ArrayType(result_schema),
    )
    return scored.select("*", F.inline("_answers")).drop("_answers")
