"""The input tables and their declared schemas."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_ORDER, FOREST, LINEAR, LSTM
from barloom.sources import folders
from barloom.sources.csv_files import cleaned_bar_folder
from barloom.sources.versioned import Table

SCALER_COLUMNS = ("feature_min", "feature_max", "target_min", "target_max")

# LSTM tensor names, in the order they appear in the flattened weight vector.
LSTM_TENSORS = (
    *(
        f"{layer}_{part}"
        for layer in ("lstm1", "lstm2")
        for part in ("kernel", "recurrent", "bias")
    ),
    "dense_kernel",
    "dense_bias",
)

_SAVED_MODEL_FIELDS = (
    "model_id bigint, run_id string, symbol string, saved_at timestamp_ntz"
)
_SCALER_FIELDS = "feature_min array<double>, feature_max array<double>, target_min double, target_max double"
_TREE_FIELDS = (
    "split_feature array<int>, threshold array<double>, left_child array<int>, right_child array<int>, "
    "node_value array<double>"
)

SCHEMAS = {
    "price_bars": (
        "symbol string, ts timestamp_ntz, open double, high double, low double, close double, "
        "volume double, loaded_at timestamp_ntz"
    ),
    "quote_payloads": (
        "fetch_id bigint, symbol string, fetched_at timestamp_ntz, output_size string, body string"
    ),
    "raw_bars": (
        "symbol string, bar_date string, open string, high string, low string, close string, "
        "volume string, landed_at timestamp_ntz"
    ),
    "bar_files": "file_name string, landed_at timestamp_ntz, csv_text string",
    "predict_requests": "request_id bigint, symbol string, received_at timestamp_ntz, body string",
    "past_predictions": (
        "symbol string, model_type string, ts timestamp_ntz, actual double, predicted double, "
        "scored_at timestamp_ntz"
    ),
    "training_runs": (
        "run_id string, session_id bigint, symbol string, model_type string, "
        "started_at timestamp_ntz, params map<string,string>, train_rmse double, test_rmse double, "
        "train_mae double, test_mae double, test_r2 double, target_range double, "
        "importances array<struct<feature:string,importance:double>>, "
        "history array<struct<epoch:int,loss:double,val_loss:double>>"
    ),
    "model_registry": (
        "symbol string, model_type string, model_version bigint, run_id string, "
        "artifact_path string, registered_at timestamp_ntz"
    ),
    # Per-symbol models and scalers. A forest or network is larger than its symbol's bar data, so its
    # parameters are packed as binary, which Spark can move without per-element processing.
    "linear_models": "symbol string, intercept double, weights array<double>",
    "forest_models": "symbol string, roots array<int>, nodes binary, importances array<double>",
    "lstm_models": (
        "symbol string, units int, weights binary, n_train bigint, n_held_out bigint, best_epoch bigint, "
        "loss array<double>, val_loss array<double>, restored_val_loss double"
    ),
    "saved_scalers": f"symbol string, {_SCALER_FIELDS}",
    # Pooled models, shared by all symbols.
    "pooled_linear_model": "intercept double, weights array<double>",
    "forest_trees": f"tree_id bigint, {_TREE_FIELDS}",
    "lstm_weights": "tensor_name string, n_rows int, n_cols int, weights array<double>",
    # All models saved by previous runs; a symbol can have any number of them.
    "trained_linear": f"{_SAVED_MODEL_FIELDS}, intercept double, weights array<double>",
    "trained_forests": f"{_SAVED_MODEL_FIELDS}, trees array<struct<{_TREE_FIELDS}>>",
    "trained_networks": ", ".join(
        [
            _SAVED_MODEL_FIELDS,
            _SCALER_FIELDS,
            *(f"{name} array<double>" for name in LSTM_TENSORS),
        ]
    ),
}

# Metadata that training jobs save with each model: see ``Experiment.keep_model``.
_MODEL_METADATA_FIELDS = (
    "model_id bigint, run_id string, saved_at timestamp_ntz, card string, feature_names array<string>, "
    "extras array<string>"
)


class ModelTables(NamedTuple):
    """Table names for a model type: current per-symbol, pooled, best-model history and externally trained."""

    per_symbol: str
    pooled: str
    versions: str
    trained: str


MODEL_TABLES = {
    LINEAR: ModelTables(
        "linear_models", "pooled_linear_model", "linear_versions", "trained_linear"
    ),
    FOREST: ModelTables(
        "forest_models", "forest_trees", "forest_versions", "trained_forests"
    ),
    LSTM: ModelTables(
        "lstm_models", "lstm_weights", "lstm_versions", "trained_networks"
    ),
}

_UPSERTED_BY_SYMBOL = ("linear_models", "forest_models", "lstm_models", "saved_scalers")

# Typical size of a Parquet row group, the smallest unit a scan task can read.
_ROW_GROUP_BYTES = 128 << 20


def get_output_table(spark: SparkSession, folder: str, name: str) -> Table:
    """Return the versioned table ``name`` in a job's output directory."""
    keys = ["symbol"] if name in _UPSERTED_BY_SYMBOL else []
    has_metadata = any(
        name in (tables.per_symbol, tables.pooled) for tables in MODEL_TABLES.values()
    )
    schema = (
        f"{SCHEMAS[name]}, {_MODEL_METADATA_FIELDS}"
        if has_metadata
        else SCHEMAS.get(name)
    )
    return Table(spark, f"{folder}/{name}", keys, schema)


def init_table_from_input(
    spark: SparkSession, data_dir: str, folder: str, name: str
) -> Table:
    """Return an output table. If it is new, seed version 0 from the input table of the same name, if any."""
    table = get_output_table(spark, folder, name)
    if table.latest_version() is None and has_table(spark, data_dir, name):
        table.replace(read_table(spark, data_dir, name), version=0)
    return table


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return any(
        folders.exists(spark, f"{data_dir}/{name}{suffix}")
        for suffix in (".parquet", "")
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet``, falling back to the versioned table ``<name>`` written by another job."""
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path) and folders.exists(spark, f"{data_dir}/{name}"):
        return get_output_table(spark, data_dir, name).read()
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bars for training or scoring from ``price_bars``, falling back to a cleaning job's CSV output."""
    csv_source = cleaned_bar_folder(data_dir)
    if not has_table(spark, data_dir, "price_bars") and folders.exists(
        spark, csv_source.path
    ):
        return csv_source.read(spark).withColumn(
            "ts", F.col("ts").cast("timestamp_ntz")
        )
    return read_table(spark, data_dir, "price_bars").select("symbol", *BAR_ORDER)


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it if the scan would leave cores idle."""
    df = read_table(spark, data_dir, name)
    cores = spark.sparkContext.defaultParallelism
    has_few_row_groups = len(df._jdf.inputFiles()) < cores and (
        folders.size_in_bytes(spark, f"{data_dir}/{name}.parquet")
        < cores * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if has_few_row_groups else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read ``<name>.parquet`` as a stream. It can be a single file or a landing directory."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source only accepts a single file if its path is a glob pattern.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
