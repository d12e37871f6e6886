"""CSV ingestion and export: folders with one file per symbol, and raw files with unknown headers."""

from __future__ import annotations

import io
import os
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_HEADER, PREDICTION_HEADER, OHLCV_COLUMNS
from barloom.functions.values import format_count, format_time
from barloom.session import conf_default, get_parallelism
from barloom.sources import folders

# Preserve whitespace in fields and escape embedded quotes by doubling them.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Options for writing a single column verbatim, without quoting or escaping.
_RAW_LINE_OPTIONS = {"sep": "\x1f", "quote": "", "escape": "", "escapeQuotes": "false"}

# On a mounted filesystem Hadoop would write a checksum file next to each export, which doubles the
# file count and makes an export unreadable once it is edited.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_LINES_PER_BATCH = 10_000

# Maximum size of a file that is read as a single row.
_WHOLE_FILE_BYTES = 1 << 20

# Spark's placeholder for a null or empty partition value in a path.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The fixed schema of Spark's binaryFile source, which only opens files if the content column is selected.
_FILE_LISTING_SCHEMA = {
    "path": "string not null",
    "modificationTime": "timestamp not null",
    "length": "bigint not null",
    "content": "binary",
}

# Sort keys that restore the row order of the source files.
FILE_ORDER = ("_file_no", "_file", "_block_start", "_line")


def symbol_from_file_name() -> Column:
    """Extract the symbol from a bar file's ``file_name``."""
    return F.regexp_replace("file_name", r"_daily\.csv\z", "")


def add_file_order(scan: DataFrame) -> DataFrame:
    """Add the :data:`FILE_ORDER` columns to a DataFrame read directly from files."""
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).try_cast(
        "bigint"
    )
    sort_keys = (
        part_number,
        F.col("_metadata.file_name"),
        F.col("_metadata.file_block_start"),
    )
    return scan.withColumns(
        dict(zip(FILE_ORDER, (*sort_keys, F.monotonically_increasing_id())))
    )


def _create_file_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(pa.table({"file_name": pa.array(names, pa.string())}))


def _read_hidden_file_lines(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    """Read lines from files that Spark skips as hidden, such as the file for the index ``.DJI``."""
    folder_uri = folders.to_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(folder_uri)
        for name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            with io.TextIOWrapper(
                fs.open_input_stream(f"{path}/{name}"), "utf-8-sig", "replace"
            ) as stream:
                lines = (
                    {"file_name": name, "line": line.rstrip("\n"), "_line": n}
                    for n, line in enumerate(stream)
                )
                while chunk := list(islice(lines, _LINES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(chunk)

    file_names_df = _create_file_names_df(spark, names).repartition(
        min(len(names), get_parallelism(spark)), "file_name"
    )
    return file_names_df.mapInArrow(
        read_files, "file_name string, line string, _line bigint"
    )


def _read_flat_lines(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> DataFrame:
    scan = add_file_order(spark.read.option("pathGlobFilter", "*.csv").text(folder))
    # Spark reports URI-encoded file names, where "+" is literal and must not be decoded as a space.
    name = F.url_decode(F.replace("_file", F.lit("+"), F.lit("%2B")))
    lines = scan.select(
        name.alias("file_name"), F.col("value").alias("line"), *FILE_ORDER
    )
    if hidden_names := [
        name
        for name in names
        if name.startswith(".") or (name.startswith("_") and "=" not in name)
    ]:
        lines = lines.unionByName(
            _read_hidden_file_lines(spark, folder, hidden_names),
            allowMissingColumns=True,
        )
    return lines.unionByName(
        _create_file_names_df(spark, names), allowMissingColumns=True
    ).withColumn("symbol", symbol_from_file_name())


def _has_symbol_partitions(names: Sequence[str]) -> bool:
    return any(
        name.startswith("symbol=") and not name.endswith(".csv") for name in names
    )


def _read_partitioned_text(
    spark: SparkSession, folder: str, whole: bool = False
) -> DataFrame:
    return bar_folder(folder).load(
        spark, spark.read.format("text").option("wholetext", whole), {"value": "string"}
    )


def _select_partitioned_lines(scan: DataFrame) -> DataFrame:
    return add_file_order(scan).selectExpr(
        "symbol", "_file AS file_name", "value AS line", *FILE_ORDER
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each non-empty CSV ``line`` with its ``symbol``, ``file_name`` and :data:`FILE_ORDER` columns.

    Supports flat ``<symbol>_daily.csv`` files and ``symbol=<symbol>`` partitions; large files are split. Each flat
    file gets a trailing null line as a sentinel, so that empty files still appear in the result.
    """
    names = folders.list_names(spark, folder)
    if _has_symbol_partitions(names):
        lines = _select_partitioned_lines(_read_partitioned_text(spark, folder))
    else:
        lines = _read_flat_lines(
            spark, folder, [name for name in names if name.endswith(".csv")]
        )
    return lines.filter(~F.col("line").eqNullSafe(""))


def read_by_size(
    spark: SparkSession, folder: str
) -> tuple[DataFrame | None, DataFrame]:
    """Read small files in ``symbol=<symbol>`` partitions as single rows of ``symbol`` and ``lines``, and all others
    as in :func:`read_lines`. Sizes come from the file listing, so each scan opens only its own files.
    """
    if not _has_symbol_partitions(folders.list_names(spark, folder)):
        return None, read_lines(spark, folder)
    is_small_file = F.col("_metadata.file_size") <= _WHOLE_FILE_BYTES
    # Match Spark's line reader, which strips the byte order mark and treats a lone carriage return as a line break.
    text = F.replace(
        F.regexp_replace("value", "\\A\ufeff", ""), F.lit("\r"), F.lit("\n")
    )
    lines = F.array_remove(F.split(text, "\n"), "").alias("lines")
    small_files_df = (
        _read_partitioned_text(spark, folder, whole=True)
        .filter(is_small_file)
        .select("symbol", lines)
    )
    return small_files_df, _select_partitioned_lines(
        _read_partitioned_text(spark, folder).filter(~is_small_file)
    ).filter("line != ''")


def _iter_series_buffers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the key and concatenated ``line`` bytes for each consecutive run of the same ``series`` in a batch."""
    for batch in batches:
        series_runs = pc.run_end_encode(batch["series"])
        lines = pa.ListArray.from_arrays(
            [0, *series_runs.run_ends.to_pylist()], batch["line"]
        )
        chunks = pc.binary_join(lines, pa.scalar("", batch["line"].type))
        yield from zip(
            series_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
        )


@dataclass(frozen=True)
class CsvFolder:
    """A CSV dataset with a Hive-style ``<key>=<value>`` partition per series and a header in every file.

    ``columns`` maps column names to types, and ``header`` lists their names in the files. Partition
    values are percent-encoded in the path, so that any symbol round-trips unchanged.
    """

    path: str
    header: Sequence[str]
    columns: dict[str, str]
    keys: Sequence[str] = ("symbol",)

    def write(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        replacing: DataFrame | bool = False,
    ) -> None:
        """Overwrite the partition of each series in ``df``, sorted by ``order_by``; other partitions are kept.

        ``df`` must already be partitioned by ``Series.distribute``. Series that match ``replacing``
        on some or all of their keys, but have no rows in ``df``, are truncated to a header-only file.
        ``replacing=True`` matches every series in the folder.
        """
        spark = df.sparkSession
        rerun = folders.exists(spark, self.path)
        fields = [
            self._cell(name).alias(header_name)
            for name, header_name in zip(self.columns, self.header)
        ]
        sorted_df = self._encoded(df).sortWithinPartitions(
            *self.keys, *map(F.asc_nulls_last, order_by)
        )
        line = F.to_csv(F.struct(*fields), _CSV_OPTIONS)
        if not rerun and folders.is_mounted(spark, self.path):
            self._create_on_mount(sorted_df, line)
        elif self._titles_repeat():
            # Spark rejects duplicate column names (case-insensitive), so write lines as one column aliased to the header.
            self._save(
                sorted_df.select(*self.keys, line.alias(self._header_line(spark))),
                rerun,
                **_RAW_LINE_OPTIONS,
            )
        else:
            self._save(sorted_df.select(*self.keys, *fields), rerun)
        if rerun and replacing is not False:
            self._blank_out(df, replacing)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows with the declared schema, decoding the partition keys from the path."""
        # Only string columns can contain line breaks. Without multiLine, large files are read in parallel.
        reader = spark.read.format("csv").options(
            **_CSV_OPTIONS, multiLine="string" in self.columns.values()
        )
        df = self.load(spark, reader, dict(zip(self.header, self.columns.values())))
        return df.toDF(*self.keys, *self.columns)

    def load(
        self, spark: SparkSession, reader: DataFrameReader, columns: dict[str, str]
    ) -> DataFrame:
        """Load the files with ``reader``, decoding the partition keys from the path."""
        column_types = {**columns, **dict.fromkeys(self.keys, "string")}
        with conf_default(
            spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
        ):
            scan = reader.schema(
                ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
            ).load(self.path)
        return scan.select(
            *(F.url_decode(F.coalesce(key, F.lit(""))).alias(key) for key in self.keys),
            *columns,
        )

    def _cell(self, name: str) -> Column:
        if self.columns[name] in ("date", "timestamp_ntz"):
            return format_time(F.col(name))
        if name == "volume" and self.columns[name] == "double":
            return format_count(F.col(name))
        return F.col(name)

    def _encoded(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {key: F.url_encode(key) for key in self.keys if key in df.columns}
        )

    def _titles_repeat(self) -> bool:
        return len({name.lower() for name in (*self.keys, *self.header)}) < len(
            self.keys
        ) + len(self.header)

    def _header_line(self, spark: SparkSession) -> str:
        if self._titles_repeat():
            return ",".join(
                '"' + header_name.replace('"', '""') + '"'
                for header_name in self.header
            )
        return (
            spark.sql("VALUES (0)")
            .select(F.to_csv(F.struct(*map(F.lit, self.header)), _CSV_OPTIONS))
            .first()[0]
        )

    def _create_on_mount(self, sorted_df: DataFrame, line: Column) -> None:
        """Create the same files as :meth:`_save`, with each task writing its own series directly to the mount.

        On a mounted filesystem, Hadoop without its native library spawns a ``chmod`` process for every file and
        folder, and the driver then moves the folders sequentially. For short series this dominates the write time.
        """
        spark = sorted_df.sparkSession
        keys = self.keys
        write_id = uuid.uuid4()
        header = f"{self._header_line(spark)}\n".encode()
        lines = sorted_df.select(
            F.concat_ws("/", *(F.coalesce(key, F.lit("")) for key in keys)).alias(
                "series"
            ),
            F.concat(line, F.lit("\n")).alias("line"),
        )

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            task, n_files = TaskContext.get(), 0
            for series, buffers in groupby(
                _iter_series_buffers(batches), itemgetter(0)
            ):
                partition_values = (
                    series.replace("%", "%25").replace("*", "%2A").split("/")
                )
                folder = os.path.join(
                    staging_dir,
                    *(
                        f"{key}={value or _HIVE_DEFAULT_PARTITION}"
                        for key, value in zip(keys, partition_values)
                    ),
                )
                os.makedirs(folder, exist_ok=True)
                # All attempts of a task use the same final file name, so retries do not create duplicate files.
                with open(f"{folder}/.attempt-{task.taskAttemptId()}", "wb") as file:
                    file.write(header)
                    file.writelines(buffer for _, buffer in buffers)
                os.replace(
                    file.name,
                    f"{folder}/part-{task.partitionId():05d}-{write_id}.c000.csv",
                )
                n_files += 1
            yield pa.record_batch({"n_files": [n_files]})

        with folders.draft_of(spark, self.path) as staging_dir:
            lines.mapInArrow(write_files, "n_files bigint").collect()

    def _save(self, df: DataFrame, rerun: bool, **options: str) -> None:
        writer = df.write.partitionBy(*self.keys).options(**_CSV_OPTIONS | options)
        if folders.is_mounted(df.sparkSession, self.path):
            writer = writer.options(**_NO_CHECKSUM_FILES)
        if rerun:
            writer = writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            )
        writer.csv(self.path)

    def _blank_out(self, written_df: DataFrame, replacing: DataFrame | bool) -> None:
        spark = written_df.sparkSession
        header_line = ",".join(self.header)
        files = self.load(spark, spark.read.format("binaryFile"), _FILE_LISTING_SCHEMA)
        existing_keys = (
            files.filter(F.col("length") > len(header_line) + 1)
            .select(*self.keys)
            .distinct()
        )
        if replacing is not True:
            existing_keys = existing_keys.join(
                replacing, replacing.columns, "left_semi"
            )
        written_keys = written_df.select(*self.keys).distinct()
        stale_keys = folders.materialize(
            existing_keys.join(written_keys, list(self.keys), "left_anti")
        )
        if not stale_keys.isEmpty():
            # A row with a single null field emits no line, so aliasing it to the header writes a header-only file.
            null_column = F.lit(None).cast("string").alias(header_line)
            self._save(
                self._encoded(stale_keys).select(*self.keys, null_column),
                rerun=True,
                sep="\t",
            )


def text_bar_folder(path: str) -> CsvFolder:
    """Return a CSV folder of raw bars, with values kept as the strings sent by the quote service."""
    return CsvFolder(
        path, BAR_HEADER, dict.fromkeys(("bar_date", *OHLCV_COLUMNS), "string")
    )


def bar_folder(path: str, time_type: str = "timestamp_ntz") -> CsvFolder:
    """Return a CSV folder of typed bars, where ``ts`` is a ``date`` or a ``timestamp_ntz``."""
    return CsvFolder(
        path, BAR_HEADER, {"ts": time_type, **dict.fromkeys(OHLCV_COLUMNS, "double")}
    )


def cleaned_bar_folder(out_dir: str) -> CsvFolder:
    """Return the CSV folder where a cleaning job writes its daily bars."""
    return bar_folder(f"{out_dir}/clean", "date")


def prediction_folder(
    path: str, date_column: str = "ts", date_type: str = "timestamp_ntz"
) -> CsvFolder:
    """Return a CSV folder of predictions by model type and symbol, with ``date_column`` written as ``Date``."""
    columns = {date_column: date_type, "actual": "double", "predicted": "double"}
    return CsvFolder(path, PREDICTION_HEADER, columns, ("model_type", "symbol"))
