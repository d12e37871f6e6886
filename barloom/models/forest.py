"""Random forest regression of ``label`` on the features, either pooled over all symbols or per symbol."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barloom.columns import FEATURES
from barloom.models import long_forests, tasks
from barloom.models.kernels import trees
from barloom.models.kernels.trees import Forest
from barloom.models.settings import ForestSettings
from barloom.models.tasks import as_numpy
from barloom.operators.features import feature_vector
from barloom.operators.frames import union_all
from barloom.operators.series import Series
from barloom.session import MAX_TASK_ROWS
from barloom.sources.folders import new_scratch_path
from barloom.sources.tables import SCHEMAS

_NODE_COLUMNS = Forest._fields[1:]

# Binary layout of one record in the ``nodes`` column of ``forest_models``.
_PACKED_NODE = np.dtype(list(zip(_NODE_COLUMNS, ("<i2", "<f8", "<i4", "<i4", "<f8"))))

# Per-task budget of rows * trees, which determines how many of a series' trees one task trains.
_ROW_TREES_PER_TASK = 200_000

# Per-task memory budget for histogram aggregation.
_HISTOGRAM_MEGABYTES = 32


def fit_on_cluster(
    df: DataFrame, settings: ForestSettings
) -> RandomForestRegressionModel:
    """Fit a single forest on any number of rows using MLlib's histogram-based training.

    MLlib has no setting for the minimum rows to split a node, so twice the minimum leaf size applies instead. Its
    bootstrap samples depend on partitioning and row order, so the input is first repartitioned and sorted.
    """
    train_df = (
        df.repartition(tasks.shard_count(df.count()), "symbol", "pos")
        .sortWithinPartitions("symbol", "pos")
        .select(array_to_vector(feature_vector()).alias("features"), "label")
    )
    return RandomForestRegressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        minInstancesPerNode=settings.min_rows_per_leaf,
        featureSubsetStrategy="all",
        maxMemoryInMB=_HISTOGRAM_MEGABYTES,
        seed=settings.seed,
    ).fit(train_df)


def tree_table(spark: SparkSession, model: RandomForestRegressionModel) -> DataFrame:
    """Convert an MLlib forest to the ``forest_trees`` schema, with one row per tree."""
    path = new_scratch_path(spark)
    model.save(path)
    node = F.struct(
        "nodeData.id",
        F.col("nodeData.split.featureIndex").alias("split_feature"),
        F.coalesce(
            F.get("nodeData.split.leftCategoriesOrThreshold", 0), F.lit(0.0)
        ).alias("threshold"),
        F.col("nodeData.leftChild").alias("left_child"),
        F.col("nodeData.rightChild").alias("right_child"),
        F.col("nodeData.prediction").alias("node_value"),
    )
    return (
        spark.read.parquet(f"{path}/data")
        .groupBy(F.col("treeID").cast("bigint").alias("tree_id"))
        .agg(F.sort_array(F.collect_list(node)).alias("nodes"))
        .select("tree_id", *(f"nodes.{name}" for name in _NODE_COLUMNS))
    )


def _forest_from_tree_table(table: pa.Table | pa.RecordBatch) -> Forest:
    """Build a forest from a table with one row per tree and one list column per node attribute."""
    nodes_by_tree = zip(*(table[name] for name in _NODE_COLUMNS))
    return trees.join(
        [
            Forest(np.zeros(1, int), *(col.values.to_numpy() for col in tree))
            for tree in nodes_by_tree
        ]
    )


def _load_forest(trees_df: DataFrame) -> Forest:
    table = tasks.collect_shared_model(
        trees_df, F.size("node_value") * len(_NODE_COLUMNS)
    )
    return _forest_from_tree_table(table.sort_by("tree_id"))


def shared_prediction(trees_df: DataFrame) -> Column:
    """Broadcast a forest stored in the ``forest_trees`` schema and return a column of its predictions."""
    broadcast_forest = trees_df.sparkSession.sparkContext.broadcast(
        tuple(_load_forest(trees_df))
    )

    @F.arrow_udf("double")
    def forest_prediction(features: pa.Array) -> pa.Array:
        return pa.array(
            trees.predict(Forest(*broadcast_forest.value), as_numpy(features))
        )

    return forest_prediction(feature_vector())


def _serialize_forest(forest: Forest, importances: np.ndarray) -> dict[str, Any]:
    nodes = np.rec.fromarrays(forest[1:], _PACKED_NODE)
    return {"roots": forest.roots, "nodes": nodes.tobytes(), "importances": importances}


def _deserialize_forest(model: pa.Table) -> Forest:
    nodes = np.frombuffer(model["nodes"][0].as_buffer(), _PACKED_NODE)
    return Forest(
        as_numpy(model["roots"])[0], *(nodes[name].copy() for name in _NODE_COLUMNS)
    )


def _merge_forests(chunks: pa.Table) -> dict[str, Any]:
    """Merge the partial forests trained by separate tasks into one serialized forest."""
    chunks = chunks.sort_by("first_tree")
    forests = [_deserialize_forest(chunks.slice(i, 1)) for i in range(len(chunks))]
    weights = np.array(
        [
            np.count_nonzero(forest.split_feature[forest.roots] >= 0)
            for forest in forests
        ]
    )
    return _serialize_forest(
        trees.join(forests),
        weights @ as_numpy(chunks["importances"]) / max(weights.sum(), 1),
    )


def fit_per_symbol(
    df: DataFrame, settings: ForestSettings, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit one forest per symbol and return it with its feature importances in the ``forest_models`` schema.

    ``feature_no`` is the 1-based index of a symbol's ``n_train`` rows. A short series is trained in one task, a
    longer one has its trees distributed across tasks, and one too large for any task is processed in blocks.
    All three strategies produce the same forest.
    """
    max_rows = MAX_TASK_ROWS.get(df.sparkSession)
    schema = SCHEMAS["forest_models"]

    def fit_chunk(chunk: pa.Table) -> dict[str, Any]:
        chunk, first_tree = chunk.sort_by("feature_no"), chunk["first_tree"][0].as_py()
        tree_ids = range(settings.n_trees)[
            first_tree : first_tree + chunk["per_task"][0].as_py()
        ]
        fit_result = trees.grow_forest(
            as_numpy(chunk["features"]), as_numpy(chunk["label"]), settings, tree_ids
        )
        return {"first_tree": first_tree, **_serialize_forest(*fit_result)}

    def fit_in_chunks(series_df: DataFrame) -> DataFrame:
        first_trees = F.sequence(F.lit(0), F.lit(settings.n_trees - 1), "per_task")
        chunks_df = series_df.withColumn("first_tree", F.explode(first_trees))
        return tasks.fit_each(
            chunks_df,
            ["n_train", "symbol", "first_tree"],
            fit_chunk,
            f"{schema}, first_tree bigint",
        )

    def merge_chunks(chunks: pa.Table) -> pa.Table:
        return tasks.as_arrow(
            [{"symbol": chunks["symbol"][0].as_py(), **_merge_forests(chunks)}],
            arrow_schema,
        )

    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    trees_per_task = F.expr(f"greatest({_ROW_TREES_PER_TASK} div n_train, 1)").alias(
        "per_task"
    )
    vector = feature_vector(features).alias("features")
    train_df = df.select(
        "symbol", "feature_no", "n_train", trees_per_task, vector, "label"
    )
    in_memory_df = train_df.where(F.col("n_train") <= max_rows)
    long_df = train_df.where(F.col("n_train") > max_rows)
    is_single_task = F.col("per_task") >= settings.n_trees
    model_dfs = [
        fit_in_chunks(in_memory_df.where(~is_single_task))
        .groupBy("symbol")
        .applyInArrow(merge_chunks, schema),
        fit_in_chunks(in_memory_df.where(is_single_task)).drop("first_tree"),
    ]
    if not long_df.isEmpty():
        model_dfs.append(
            long_forests.fit(long_df, settings, max_rows, _serialize_forest)
        )
    return union_all(model_dfs)


def _forest_columns(models_df: DataFrame) -> tuple[str, ...]:
    return ("roots", "nodes") if "nodes" in models_df.columns else ("trees",)


def _predict(model: pa.Table, inputs: np.ndarray) -> np.ndarray:
    if "nodes" in model.column_names:
        return trees.predict(_deserialize_forest(model), inputs)
    return trees.predict(
        _forest_from_tree_table(
            pa.RecordBatch.from_struct_array(model["trees"][0].values)
        ),
        inputs,
    )


def predict_per_symbol(
    df: DataFrame,
    models_df: DataFrame,
    features: Sequence[str] = FEATURES,
    series: Series | None = None,
) -> DataFrame:
    """Add ``predicted`` to the feature rows whose symbol has a forest in ``models_df``, serialized or as ``trees``."""
    vectors_df = df.withColumn("features", feature_vector(features)).drop(*features)
    forests_df = models_df.select("symbol", *_forest_columns(models_df))
    return tasks.predict_per_series(
        vectors_df, "features", forests_df, _predict, "predicted", series
    )


def predict_versions(
    df: DataFrame, models_df: DataFrame, features: Sequence[str], series: Series
) -> DataFrame:
    """Return each feature row once per model version of its symbol, with ``model_id`` and ``predicted``.

    Assumes a small number of versions per symbol.
    """
    vectors_df = df.withColumn("features", feature_vector(features)).drop(*features)
    forests_df = models_df.select("symbol", "model_id", *_forest_columns(models_df))
    return tasks.predict_versions(vectors_df, "features", forests_df, _predict, series)
