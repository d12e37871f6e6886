"""LSTM training and inference on scaled sequences, with either a pooled model or one model per symbol.

Samples have ``steps`` and ``label_scaled`` columns. Rows flagged ``held_out`` form the validation set. They are
excluded from training, and their loss drives early stopping and the selection of the best epoch's weights.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.columns import FEATURES, LOOKBACK
from barloom.models import tasks
from barloom.models.kernels import network
from barloom.models.kernels.network import EarlyStopping, Network, Trainer, TrainingRun
from barloom.models.settings import NetworkSettings
from barloom.models.tasks import as_numpy
from barloom.operators.frames import union_all
from barloom.operators.series import Series, apply_per_series
from barloom.session import MAX_TASK_ROWS, run_concurrently, get_parallelism
from barloom.sources.folders import materialize_keys, materialize
from barloom.sources.tables import LSTM_TENSORS, SCALER_COLUMNS, SCHEMAS

# Element type of the binary ``weights`` column in ``lstm_models``.
_WEIGHT_DTYPE = np.dtype("<f4")

# ``lot`` is a collision-free hash of the sample's position, so this sort order is deterministic.
_SAMPLE_ORDER = ("held_out", "lot")

# A packed row holds the training or validation samples of one block of a long series,
# sorted in training order and serialized in the same format as the weights.
_BLOCK_KEYS = ("symbol", "block", "held_out")
_PACKED_BLOCK_SCHEMA = (
    "symbol string, block bigint, held_out boolean, n_before bigint, n_samples bigint, n_features int, "
    "steps binary, labels binary"
)

# Training state of a long series: ``state`` and ``latest`` weights while in progress, the model once finished.
_TRAINING_STATE_SCHEMA = f"{SCHEMAS['lstm_models']}, n_features int, first_held bigint, last_held bigint, state binary, latest binary"

# Maximum blocks processed between checkpoints. Bounds the query plan size and the recomputation after executor loss.
_BLOCKS_PER_CHECKPOINT = 8

# One in every N short series is deferred to whichever cores become idle first.
_KEPT_BACK_ONE_IN = 3


def _split_train_validation(
    samples: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the training inputs and labels, followed by the validation inputs and labels."""
    steps, labels = (
        as_numpy(samples[name]).astype(np.float32) for name in ("steps", "label_scaled")
    )
    val_mask = as_numpy(samples["held_out"])
    return steps[~val_mask], labels[~val_mask], steps[val_mask], labels[val_mask]


def _model(
    fit: EarlyStopping, n_train: int, n_held_out: int, restored_val_loss: float
) -> dict[str, Any]:
    return {
        "units": fit.settings.units,
        "weights": fit.weights.astype(_WEIGHT_DTYPE).tobytes(),
        "n_train": n_train,
        "n_held_out": n_held_out,
        "best_epoch": fit.best_epoch,
        "loss": fit.loss,
        "val_loss": fit.val_loss,
        "restored_val_loss": restored_val_loss,
    }


def _sort_and_split_samples(
    samples: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sort a symbol's samples into training and evaluation order, then apply :func:`_split_train_validation`."""
    return _split_train_validation(
        samples.sort_by([(name, "ascending") for name in _SAMPLE_ORDER])
    )


def _compute_run_errors(
    model: Network,
    steps: np.ndarray,
    labels: np.ndarray,
    n_before: int,
    settings: NetworkSettings,
) -> list[float]:
    """Return the squared error per run of batches for samples at offset ``n_before``. Runs never span blocks."""
    run_size = settings.batch_size * settings.shuffled_batches
    split_indices = range(-n_before % run_size, len(labels), run_size)
    return list(
        map(
            model.squared_error,
            np.split(steps, split_indices),
            np.split(labels, split_indices),
        )
    )


def _fit_in_task(samples: pa.Table, settings: NetworkSettings) -> dict[str, Any]:
    steps, labels, val_steps, val_labels = _sort_and_split_samples(samples)

    def compute_val_loss(model: Network) -> float:
        errors = _compute_run_errors(
            model, val_steps, val_labels, len(labels), settings
        )
        return float(np.cumsum(errors)[-1] / len(val_labels))

    training = TrainingRun(steps.shape[2], settings)
    while not training.fit.finished:
        training.feed(steps, labels)
        training.end_epoch(compute_val_loss(training.trainer.network))
    restored = Network(training.fit.weights, settings.units)
    return _model(
        training.fit, len(labels), len(val_labels), compute_val_loss(restored)
    )


def _pack_blocks(samples: DataFrame, block_rows: int) -> DataFrame:
    """Pack long series into :data:`_PACKED_BLOCK_SCHEMA` rows to avoid sorting and converting samples every epoch."""

    def pack_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        steps, labels = (
            as_numpy(block[name]).astype(_WEIGHT_DTYPE)
            for name in ("steps", "label_scaled")
        )
        row = {name: block[name][0].as_py() for name in _BLOCK_KEYS}
        row |= {
            "n_before": block["place"][0].as_py() - 1,
            "n_samples": len(labels),
            "n_features": steps.shape[2],
        }
        return tasks.as_arrow(
            [row | {"steps": steps.tobytes(), "labels": labels.tobytes()}], arrow_schema
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(_PACKED_BLOCK_SCHEMA))
    numbered = apply_per_series(
        samples, lambda rows, series: series.number(rows, _SAMPLE_ORDER, "place")
    )
    numbered = numbered.withColumn("block", F.expr(f"(place - 1) div {block_rows}"))
    return numbered.groupBy(*_BLOCK_KEYS).applyInArrow(pack_block, _PACKED_BLOCK_SCHEMA)


def _unpack_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    steps, labels = (
        np.frombuffer(block[name][0].as_buffer(), _WEIGHT_DTYPE)
        for name in ("steps", "labels")
    )
    return steps.reshape(len(labels), -1, block["n_features"][0].as_py()), labels


def _evaluate_validation_loss(
    states: DataFrame,
    blocks: DataFrame,
    weights: str,
    settings: NetworkSettings,
    record_loss: Callable[[dict[str, Any], float], dict[str, Any]],
) -> DataFrame:
    """Evaluate the ``weights`` column on all validation blocks in parallel and update each state with ``record_loss``.

    Only the first replica of the weights carries the training state. ``states`` is read once, so it does not need
    to be materialized first.
    """

    def evaluate_block(block: pa.Table, replica: pa.Table) -> pa.Table:
        if not len(replica):
            return replica_arrow_schema.empty_table()
        (row,), errors = replica.to_pylist(), []
        if len(block):
            model = Network(np.frombuffer(row[weights], _WEIGHT_DTYPE), settings.units)
            errors = _compute_run_errors(
                model, *_unpack_block(block), block["n_before"][0].as_py(), settings
            )
        return pa.Table.from_pylist(
            [row | {"errors": errors} | ({weights: None} if row["copy"] else {})],
            replica_arrow_schema,
        )

    def aggregate_loss(block_results: pa.Table) -> pa.Table:
        # Sum the run errors in order so the result is bitwise identical regardless of block boundaries.
        rows = block_results.sort_by("block").to_pylist()
        errors = [error for row in rows for error in row["errors"]]
        loss = (
            float(np.cumsum(errors)[-1] / rows[0]["n_held_out"]) if errors else math.nan
        )
        return pa.Table.from_pylist([record_loss(rows[0], loss)], arrow_schema)

    schema = states.schema
    replica_schema = StructType.fromDDL(
        f"{_TRAINING_STATE_SCHEMA}, block bigint, errors array<double>"
    )
    arrow_schema = to_arrow_schema(schema)
    replica_arrow_schema = to_arrow_schema(replica_schema)
    val_block_ids = F.when(
        F.col(weights).isNotNull(), F.sequence("first_held", "last_held")
    )
    replicas = states.select(
        "*", F.posexplode_outer(val_block_ids).alias("copy", "block")
    )
    cogroup_inputs = blocks.where("held_out"), replicas.withColumn(
        "state", F.expr("if(copy > 0, null, state)")
    )
    val_groups, replica_groups = (
        df.groupBy("symbol", "block") for df in cogroup_inputs
    )
    return (
        val_groups.cogroup(replica_groups)
        .applyInArrow(evaluate_block, replica_schema)
        .groupBy("symbol")
        .applyInArrow(aggregate_loss, schema)
    )


def _fit_in_blocks(
    samples: DataFrame, settings: NetworkSettings, max_rows: int
) -> DataFrame:
    """Train networks in parallel for series that are too large for a single task.

    Each stage trains every unfinished model on its next block and passes the state to the next stage. Adam requires
    sequential updates within a series, regardless of cluster size. Validation is order-independent, so it runs across
    the whole cluster after each epoch and once more for the restored weights.
    """
    run_size = settings.batch_size * settings.shuffled_batches
    block_rows = max(1, max_rows // run_size) * run_size
    blocks = materialize(_pack_blocks(samples, block_rows))
    size_aggs = (
        F.expr("sum(if(held_out, 0, n_samples))").alias("n_train"),
        F.expr("sum(if(held_out, n_samples, 0))").alias("n_held_out"),
        F.max("n_features").alias("n_features"),
        F.expr("min(if(held_out, block, null))").alias("first_held"),
        F.expr("max(if(held_out, block, null))").alias("last_held"),
    )
    schema = StructType.fromDDL(_TRAINING_STATE_SCHEMA)
    states = materialize(blocks.groupBy("symbol").agg(*size_aggs).to(schema))
    arrow_schema = to_arrow_schema(schema)

    def resume_training(row: dict[str, Any]) -> TrainingRun:
        training = TrainingRun(row["n_features"], settings)
        if row["state"]:
            training.resume(row["state"])
        return training

    def train_block(block: pa.Table, state: pa.Table) -> pa.Table:
        (row,) = state.to_pylist()
        if row["weights"] is None and (len(block) or row["state"] is None):
            training = resume_training(row)
            if len(block):
                training.feed(*_unpack_block(block))
            row |= {
                "state": training.state(),
                "latest": training.trainer.weights.astype(_WEIGHT_DTYPE).tobytes(),
            }
        return pa.Table.from_pylist([row], arrow_schema)

    def end_epoch(row: dict[str, Any], loss: float) -> dict[str, Any]:
        if row["weights"] is not None:
            return row
        training = resume_training(row)
        training.end_epoch(loss)
        if not training.fit.finished:
            return row | {"state": training.state()}
        return (
            row
            | _model(training.fit, row["n_train"], row["n_held_out"], math.nan)
            | {"state": None, "latest": None}
        )

    while (
        max_train_rows := states.where("weights is null")
        .agg(F.max("n_train"))
        .first()[0]
    ) is not None:
        for block_id in range(max(1, math.ceil(max_train_rows / block_rows))):
            if block_id and not block_id % _BLOCKS_PER_CHECKPOINT:
                states = materialize(states)
            block = blocks.where((F.col("block") == block_id) & ~F.col("held_out"))
            states = (
                block.groupBy("symbol")
                .cogroup(states.groupBy("symbol"))
                .applyInArrow(train_block, schema)
            )
        states = materialize(
            _evaluate_validation_loss(states, blocks, "latest", settings, end_epoch)
        )
    models = _evaluate_validation_loss(
        states,
        blocks,
        "weights",
        settings,
        lambda row, loss: row | {"restored_val_loss": loss},
    )
    return materialize(models.select(StructType.fromDDL(SCHEMAS["lstm_models"]).names))


def _assign_tasks_round_robin(rows: DataFrame, n_tasks: int) -> DataFrame:
    """Assign series to ``_task`` partitions round-robin, largest first, to balance the load."""
    sizes = (
        rows.select("n_rows", "symbol").distinct().orderBy(F.desc("n_rows"), "symbol")
    )
    assignments = materialize_keys(
        sizes.withColumn(
            "_task", (F.monotonically_increasing_id() % n_tasks).cast("int")
        )
    )
    return rows.join(assignments, sizes.columns).repartitionById(n_tasks, "_task")


class _EpochResult(NamedTuple):
    """Result of one pass over all shards. ``val_loss`` is computed on the input weights, not the updated ones."""

    weights: np.ndarray
    n_train: int
    n_held_out: int
    loss: float
    val_loss: float


def _build_shards(samples: DataFrame) -> DataFrame:
    """Shuffle the samples by hash and pack them into large rows that are cheap to reread each epoch."""
    shuffle_key = F.xxhash64("symbol", "pos")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "arrays": [
                        [array.tobytes() for array in _split_train_validation(batch)]
                    ]
                }
            )

    return (
        samples.repartition(tasks.shard_count(samples.count()), shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("steps", "label_scaled", "held_out")
        .mapInArrow(pack_batches, "arrays array<binary>")
    )


def _run_pass(
    shards: DataFrame, weights: np.ndarray, settings: NetworkSettings, epoch: int | None
) -> _EpochResult:
    """Evaluate ``weights`` and, if ``epoch`` is given, train on each shard and average the results."""

    def run_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            weights, settings, epoch or 0, TaskContext.get().partitionId()
        )
        metrics = np.zeros(4)
        for packed in (row for batch in batches for row in batch["arrays"]):
            steps, labels, val_steps, val_labels = (
                np.frombuffer(blob.as_buffer(), np.float32) for blob in packed
            )
            steps, val_steps = (
                array.reshape(-1, LOOKBACK, len(FEATURES))
                for array in (steps, val_steps)
            )
            val_error = Network(weights, settings.units).squared_error(
                val_steps, val_labels
            )
            metrics += (
                len(labels),
                len(val_labels),
                trainer.run(steps, labels) if epoch else 0,
                val_error,
            )
        sums = np.concatenate([trainer.weights * metrics[0], metrics])
        yield pa.record_batch({"slot": np.arange(len(sums)), "part": sums})

    # Sum element-wise to distribute the averaging; the driver collects only one model's worth of values.
    totals = (
        shards.mapInArrow(run_shard, "slot bigint, part double")
        .groupBy("slot")
        .agg(F.sum("part").alias("sum"))
    )
    sums = totals.toArrow().sort_by("slot")["sum"].to_numpy()
    n_train, n_held_out, train_error, val_error = (
        sums[-4:] if len(sums) else np.zeros(4)
    )
    if not n_train or not n_held_out:
        raise ValueError(
            "A network needs both samples to train on and samples that are held out"
        )
    avg_weights = (sums[:-4] / n_train).astype(np.float32)
    return _EpochResult(
        avg_weights,
        int(n_train),
        int(n_held_out),
        float(train_error / n_train),
        float(val_error / n_held_out),
    )


def fit_on_cluster(samples: DataFrame, settings: NetworkSettings) -> dict[str, Any]:
    """Train one network on any number of samples using iterative parameter mixing (McDonald et al. 2010).

    In each epoch, every task trains on its own shard from the same starting weights, and the results are
    averaged. Tasks are stateless, so losing an executor costs only its share of one epoch.
    """
    shards = _build_shards(samples).persist()
    try:
        fit = EarlyStopping(settings)
        current_pass = _run_pass(
            shards,
            network.initialize_weights(len(FEATURES), settings),
            settings,
            epoch=1,
        )
        while not fit.finished:
            # Compute each epoch's validation loss in the next epoch's job, saving one Spark job per epoch.
            epoch = len(fit.loss) + 2
            next_pass = _run_pass(
                shards,
                current_pass.weights,
                settings,
                epoch if epoch <= settings.max_epochs else None,
            )
            fit.record(current_pass.weights, current_pass.loss, next_pass.val_loss)
            current_pass = next_pass
        restored = _run_pass(shards, fit.weights, settings, epoch=None)
    finally:
        shards.unpersist()
    return _model(fit, restored.n_train, restored.n_held_out, restored.val_loss)


def tensor_table(spark: SparkSession, model: dict[str, Any]) -> DataFrame:
    """Convert a fitted network to the ``lstm_weights`` schema, with one row per matrix."""
    shapes = network.tensor_shapes(len(FEATURES), model["units"])
    end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in shapes.values()])
    tensors = np.split(np.frombuffer(model["weights"], _WEIGHT_DTYPE), end_offsets)
    rows = [
        {"tensor_name": name, "n_rows": n_rows, "n_cols": n_cols, "weights": tensor}
        for (name, (n_rows, n_cols)), tensor in zip(shapes.items(), tensors)
    ]
    return tasks.create_model_df(spark, rows, SCHEMAS["lstm_weights"])


def shared_prediction(tensors: DataFrame) -> Column:
    """Return the scaled prediction for each row's ``steps``, using a network in the ``lstm_weights`` schema."""
    saved = {
        row["tensor_name"]: row
        for row in tasks.collect_shared_model(tensors, F.size("weights")).to_pylist()
    }
    units = saved["dense_kernel"]["n_rows"] if "dense_kernel" in saved else 0
    shapes = network.tensor_shapes(len(FEATURES), units)
    if {name: (row["n_rows"], row["n_cols"]) for name, row in saved.items()} != shapes:
        raise ValueError(f"The saved network does not have the tensors {shapes}")
    weights = np.concatenate([saved[name]["weights"] for name in shapes])

    @F.arrow_udf("double")
    def lstm_prediction(steps: pa.Array) -> pa.Array:
        tanh = network.select_fastest_tanh()
        return pa.array(
            network.score(
                weights, units, as_numpy(steps), network.LARGE_SCORING_BATCH, tanh
            )
        )

    return lstm_prediction("steps")


def has_long_series(rows: DataFrame) -> bool:
    """Return whether any series' ``n_rows`` exceeds the task row limit and requires block-wise training."""
    return not rows.where(
        F.col("n_rows") > MAX_TASK_ROWS.get(rows.sparkSession)
    ).isEmpty()


def fit_per_symbol(samples: DataFrame, settings: NetworkSettings) -> DataFrame:
    """Train one network per symbol and return the models and loss curves in the ``lstm_models`` schema.

    Single-task and block-wise training produce the same network. A long series uses only one core, so the short
    series are trained concurrently and reuse the reserved cores if the long series finish early.
    """
    spark = samples.sparkSession
    max_rows = MAX_TASK_ROWS.get(spark)
    n_cores = spark.sparkContext.defaultParallelism
    examples = samples.select(
        "symbol",
        "n_rows",
        "steps",
        "label_scaled",
        "held_out",
        F.xxhash64("pos").alias("lot"),
    )
    short_series = examples.where(F.col("n_rows") <= max_rows)
    long_series = examples.where(F.col("n_rows") > max_rows)
    fit = partial(_fit_in_task, settings=settings)
    fit_each = partial(
        tasks.fit_each,
        keys=["n_rows", "symbol"],
        fit=fit,
        schema=SCHEMAS["lstm_models"],
    )
    n_long = long_series.select("symbol").distinct().count()
    if not n_long:
        return fit_each(short_series)
    # Spark schedules jobs FIFO, so reserve cores to keep the long series' blocks from queuing.
    assign_tasks = partial(
        _assign_tasks_round_robin, n_tasks=n_cores - min(n_long + 1, n_cores // 2)
    )
    is_deferred = F.pmod(F.xxhash64("symbol"), _KEPT_BACK_ONE_IN) == 0
    deferred_lock = Lock()

    def fit_deferred_once(
        models: DataFrame, partition_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if not deferred_lock.acquire(blocking=False):
            return models
        return models.unionByName(
            materialize(fit_each(partition_fn(short_series.where(is_deferred))))
        )

    fit_jobs = (
        lambda: fit_deferred_once(
            materialize(fit_each(assign_tasks(short_series.where(~is_deferred)))),
            assign_tasks,
        ),
        lambda: fit_deferred_once(
            _fit_in_blocks(long_series, settings, max_rows), lambda rows: rows
        ),
    )
    return union_all(run_concurrently(spark, *fit_jobs))


def _select_network_weights(models: DataFrame, *columns: str) -> DataFrame:
    """Select ``symbol``, ``units``, ``weights`` and extra ``columns`` from models in packed or per-tensor format."""
    if "weights" not in models.columns:
        models = models.withColumns(
            {"units": F.size("dense_kernel"), "weights": F.concat(*LSTM_TENSORS)}
        )
    return models.select("symbol", "units", "weights", *columns)


def _predict_scaled(model: pa.Table, steps: np.ndarray) -> np.ndarray:
    saved_weights = model["weights"][0]
    is_packed = isinstance(saved_weights, pa.BinaryScalar)
    weights = (
        np.frombuffer(saved_weights.as_buffer(), _WEIGHT_DTYPE)
        if is_packed
        else saved_weights.values.to_numpy()
    )
    return network.score(
        weights, model["units"][0].as_py(), steps, tanh=network.select_fastest_tanh()
    )


def _predict_prices(model: pa.Table, steps: np.ndarray) -> np.ndarray:
    """Predict prices from unscaled steps using the model's scalers. The arithmetic matches ``functions.scaling``."""

    def get_scaler_params(name: str) -> tuple[np.ndarray, np.ndarray]:
        mins, maxs = (
            as_numpy(model[f"{name}_{bound}"]).ravel()[: steps.shape[2]]
            for bound in ("min", "max")
        )
        return mins, np.where(maxs == mins, 1.0, maxs - mins)

    (feature_min, feature_range), (target_min, target_range) = get_scaler_params(
        "feature"
    ), get_scaler_params("target")
    return (
        _predict_scaled(model, (steps - feature_min) / feature_range) * target_range
        + target_min
    )


def predict_per_symbol(
    samples: DataFrame, models: DataFrame, series: Series | None = None
) -> DataFrame:
    """Add ``predicted_scaled`` to samples whose symbol has a network in ``models`` (packed or per-tensor format)."""
    networks = _select_network_weights(models)
    return tasks.predict_per_series(
        samples,
        "steps",
        networks,
        _predict_scaled,
        "predicted_scaled",
        series,
        "feature_no",
    )


def predict_versions(
    samples: DataFrame, models: DataFrame, series: Series
) -> DataFrame:
    """Score unscaled samples with every model version for their symbol, assuming few versions per symbol.

    Return one row per sample and ``model_id``, with the ``predicted`` price.
    """
    networks = _select_network_weights(models, "model_id", *SCALER_COLUMNS)
    return tasks.predict_versions(
        samples, "steps", networks, _predict_prices, series, "feature_no"
    )
