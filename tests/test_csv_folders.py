"""Tests that writes to a new CSV directory are atomic and byte-identical to Spark's CSV writer output."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from barloom.sources.csv_files import CsvFolder
from tests.support import settings

# Synthetic edge-case symbols and cell values.
SYMBOLS = ["A", "a", "", "B/C=D", "50% *", ".DJI", "é+日"]
CELLS = [
    "plain",
    "",
    None,
    " padded ",
    'say "hi"',
    "a,b",
    "#first",
    "back\\slash",
    "é\t",
]


def read_files(directory: Path) -> list[tuple[str, bytes]]:
    files = (path for path in directory.rglob("*") if path.is_file())
    return sorted(
        (str(path.parent.relative_to(directory)), path.read_bytes()) for path in files
    )


# Duplicate column names only occur in files that were read line by line, so that case has no multiline values.
@pytest.mark.parametrize(
    ("header", "texts"),
    [
        (("Text", 'n, "no"', " Last "), [*CELLS, "two\nlines"]),
        (("text", "TEXT", "symbol"), CELLS),
    ],
)
def test_initial_write_matches_spark_writer_without_per_series_commits(
    spark, tmp_path, monkeypatch, header, texts
):
    column_types = {"first": "string", "n": "double", "last": "string"}
    partition_keys = ("kind", "symbol")
    rows = [
        (cell, None if cell is None else 10.0**n / 3, cell)
        for n, cell in enumerate(texts)
    ]
    df = spark.createDataFrame(
        [(kind, symbol, *row) for kind in "xy" for symbol in SYMBOLS for row in rows],
        "kind string, symbol string, first string, n double, last string",
    ).repartition(2, "symbol")
    (tmp_path / "existing").mkdir()
    CsvFolder(str(tmp_path / "existing"), header, column_types, partition_keys).write(
        df, ["n"]
    )
    (tmp_path / "existing" / "_SUCCESS").touch()

    monkeypatch.delattr(CsvFolder, "_save")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        CsvFolder(
            f"file:{tmp_path}/new one", header, column_types, partition_keys
        ).write(df, ["n"])
    assert read_files(tmp_path / "new one") == read_files(tmp_path / "existing")


def test_failed_initial_write_leaves_no_partial_output(spark, tmp_path):
    failing_column = F.when(F.col("id") < 3, F.col("id")).otherwise(
        F.raise_error("made up for the test")
    )
    df = spark.range(0, 4, 1, 2).select(
        F.col("id").cast("string").alias("symbol"), failing_column.alias("n")
    )
    with pytest.raises(Exception, match="made up for the test"):
        CsvFolder(str(tmp_path / "new"), ["n"], {"n": "bigint"}).write(
            df.coalesce(1), ["n"]
        )
    assert not list(tmp_path.iterdir())
