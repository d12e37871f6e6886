"""File system utilities for the cluster's shared storage."""

from __future__ import annotations

import logging
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}

# Maximum number of join keys to broadcast to avoid shuffling a wide table.
MAX_BROADCAST_KEYS = 500_000

# The scratch directory has a random name, so it only contains data from this run.
_scratch_name = ContextVar("scratch_name", default=f"scratch-{uuid.uuid4().hex}")

logger = logging.getLogger(__name__)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects, which support every scheme Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI (with scheme and authority) that non-Spark libraries require."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def is_mounted(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on a local disk or network mount, rather than HDFS or an object store."""
    file_system, _ = _get_fs_and_path(spark, path)
    return file_system.getUri().getScheme() == "file"


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    # Transferring one "{path,path}" string over Py4J is much faster than thousands of Java objects.
    children = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(children)
    return (
        [entry[:-1] for entry in listing.split(f"{children[0].getParent()}/")[1:]]
        if children
        else []
    )


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory set by ``spark.checkpoint.dir``. The setting is optional only in local mode."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def resolve_output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a job's output directory: ``out_dir`` if given, otherwise a new path on shared storage."""
    folder = (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_root(spark)}/barloom/{job}-{uuid.uuid4().hex}"
    )
    logger.info("%s writes to %s", job, folder)
    return folder


def _get_scratch_folder(spark: SparkSession) -> str:
    return f"{get_shared_root(spark)}/barloom/{_scratch_name.get()}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on application exit."""
    file_system, hadoop_path = _get_fs_and_path(spark, _get_scratch_folder(spark))
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return f"{_get_scratch_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory and delete it on exit, so streams do not accumulate temporary data."""
    token = _scratch_name.set(f"scratch-{uuid.uuid4().hex}")
    file_system, hadoop_path = _get_fs_and_path(spark, _get_scratch_folder(spark))
    try:
        yield
    finally:
        _scratch_name.reset(token)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


@contextmanager
def draft_of(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a sibling staging directory, renamed to ``path`` on success. ``path`` must be a new, mounted path."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    target = Path(file_system.makeQualified(hadoop_path).toUri().getPath())
    staging_dir = target.with_name(f".draft-{uuid.uuid4().hex}")
    staging_dir.mkdir(parents=True)
    try:
        yield str(staging_dir)
        (staging_dir / "_SUCCESS").touch()
        staging_dir.rename(target)
    except BaseException:
        shutil.rmtree(staging_dir, ignore_errors=True)
        raise


def write_parquet(rows: DataFrame, path: str) -> None:
    """Write rows as Parquet to a new directory, adding a ``_SUCCESS`` marker on completion."""
    writer = rows.write.option(_SUCCESS_MARKER_KEY, True).option(
        _PARQUET_DICTIONARY_KEY, False
    )
    for name, dtype in rows.dtypes:
        # Computed numbers have high cardinality, so only dictionary-encode strings, dates and timestamps.
        if dtype in ("string", "date", "timestamp_ntz"):
            writer = writer.option(f"{_PARQUET_DICTIONARY_KEY}#{name}", True)
        # Readers load thousands of rows per batch; small row groups cap the batch size for binary data.
        if dtype == "binary":
            writer = writer.options(**_SMALL_ROW_GROUPS)
    writer.parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a shared scratch table, so they are computed once and survive executor loss."""
    path = new_scratch_path(rows.sparkSession)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_keys(keys: DataFrame, keys_per_row: Column | int = 1) -> DataFrame:
    """Materialize a narrow table of join keys, broadcasting it if small to avoid shuffling the other side."""
    keys_df = materialize(keys)
    n_keys = keys_df.agg(F.sum(F.lit(keys_per_row))).first()[0] or 0
    return F.broadcast(keys_df) if n_keys <= MAX_BROADCAST_KEYS else keys_df
