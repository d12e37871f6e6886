"""Shared streaming utilities: exactly-once micro-batch writes and deduplication across batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import LINEAR
from barloom.operators.saved_models import Models, SavedModels
from barloom.session import conf_default
from barloom.sources.folders import materialize, short_lived_scratch
from barloom.sources.tables import stream_table
from barloom.sources.versioned import Table

# Without a watermark, state never expires, so it is kept in RocksDB rather than on the heap.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class TriggerSettings:
    """Micro-batch size and trigger. With an ``interval``, such as "1 minute", the stream runs until stopped."""

    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, data_dir: str, name: str) -> DataFrame:
        return stream_table(spark, data_dir, name, self.files_per_batch)


AVAILABLE_NOW = TriggerSettings()


def write_stream_to_table(
    stream_df: DataFrame,
    table: Table,
    process_batch: Callable[[DataFrame, int], DataFrame],
    settings: TriggerSettings,
) -> None:
    """Append or upsert ``process_batch(batch_df, batch_id)`` for each micro-batch as table version ``batch_id``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has(batch_id):
            # A replayed batch must not be written again, but it must still run to commit its state.
            batch_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch(batch_df.sparkSession):
            table.add(process_batch(batch_df, batch_id), batch_id)

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{table.path}/_checkpoint"
    )
    with conf_default(
        stream_df.sparkSession, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
    ):
        query = writer.foreachBatch(write_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def snapshot_linear_models(spark: SparkSession, model_dir: str) -> Models:
    """Snapshot the latest linear models at stream startup."""
    models = SavedModels(spark, model_dir).load(LINEAR)
    return replace(models, table=materialize(models.table))


def repartition_to_cores(batch_df: DataFrame) -> DataFrame:
    """Repartition a micro-batch that is expensive to parse if it has fewer partitions than cores."""
    cores = batch_df.sparkSession.sparkContext.defaultParallelism
    return (
        batch_df.repartition(cores)
        if batch_df.rdd.getNumPartitions() < cores
        else batch_df
    )


def add_arrival_time(stream_df: DataFrame) -> DataFrame:
    """Add the micro-batch timestamp, which Spark logs and reuses on replay, as ``arrived_at``."""
    return stream_df.withColumn("arrived_at", F.current_timestamp())


def is_first_arrival() -> Column:
    """Return an aggregate that is true for groups first seen in this micro-batch. Requires :func:`add_arrival_time`."""
    return F.min("arrived_at") == F.max("arrived_at")


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not cause partition skew.
    """
    arrivals = (
        add_arrival_time(stream_df)
        .groupBy(*stream_df.columns)
        .agg(is_first_arrival().alias("is_new"))
    )
    return arrivals.filter("is_new").drop("is_new")


def update_running_totals(totals_table: Table, increments: DataFrame) -> DataFrame:
    """Return the updated running totals for the keys present in ``increments``."""
    sum_exprs = [
        F.sum(name).alias(name)
        for name in increments.columns
        if name not in totals_table.keys
    ]
    return (
        increments.withColumn("is_changed", F.lit(True))
        .unionByName(totals_table.read().withColumn("is_changed", F.lit(False)))
        .groupBy(*totals_table.keys)
        .agg(*sum_exprs, F.max("is_changed").alias("is_changed"))
        .filter("is_changed")
        .drop("is_changed")
    )
