"""Tests that whole-file reads of small files under ``symbol=<symbol>`` match the line-based reads of large files."""

import pytest

from barloom.operators import bar_files, wide_files
from barloom.sources import csv_files
from tests.support import csv_lines, get_executed_plan

# Synthetic files covering every line ending, a byte order mark, invalid UTF-8, and blank or empty content.
EDGE_CASE_FILES = {
    "symbol=A/part-00001-x.csv": b'\xef\xbb\xbfDate, close\r\n\r\n2030-01-01,1\r2030-01-02,"2,5"\n\xff,3',
    "symbol=A/other.csv": b"\n\nclose,Date\n4,2030-01-03\n",
    "symbol=B%252FC/header.csv": b"Date,close\n",
    "symbol=D/blank.csv": b"\r\n\n",
    "symbol=D/empty.csv": b"",
}


def write_files(base_dir, contents) -> str:
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


@pytest.mark.parametrize("whole_bytes", [30, 1000])
def test_whole_file_reads_match_line_based_reads(
    spark, tmp_path, monkeypatch, whole_bytes
):
    input_dir = write_files(tmp_path, EDGE_CASE_FILES)
    expected = sorted(
        bar_files.parse_file_lines(csv_files.read_lines(spark, input_dir)).collect()
    )
    monkeypatch.setattr(csv_files, "_WHOLE_FILE_BYTES", whole_bytes)
    assert (
        len(expected) == 7
        and sorted(bar_files.read_csv_lines(spark, input_dir).collect()) == expected
    )


def test_small_files_share_partitions_and_timestamps_are_parsed_once(
    spark, tmp_path, monkeypatch
):
    cores = spark.sparkContext.defaultParallelism
    content = b"Date,open,high,low,close,volume\n2030-01-01,1,2,3,4,5\n"
    input_dir = write_files(
        tmp_path, {f"symbol=S{i}/bars.csv": content for i in range(100 * cores)}
    )
    original_materialize = wide_files.materialize
    plans = []
    partition_counts = []

    def record_and_materialize(df):
        plans.append(get_executed_plan(df))
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(wide_files, "materialize", record_and_materialize)
    assert wide_files.WideBars.clean(spark, input_dir).rows.count() == 100 * cores
    assert sum("as timestamp_ntz" in plan for plan in plans) == 1
    assert partition_counts[0] <= 2 * cores


def test_cleaning_stores_prices_and_numeric_extra_columns_as_numbers(
    spark, tmp_path, monkeypatch
):
    contents = {
        "symbol=A/bars.csv": b"Date,open,high,low,close,volume,x\n2030-01-01,1,2,3,+4,5,6e1\n2030-01-01,1,2,3,4,5,60\n",
        "symbol=B/bars.csv": b"Date,x,open,high,low,close,volume\n2030-01-01,6e1,1,2,3,4,5\n2030-01-02,no,1,2,3,4,5\n",
    }
    original_materialize = wide_files.materialize
    saved_dfs = []
    monkeypatch.setattr(
        wide_files,
        "materialize",
        lambda df: saved_dfs.append(original_materialize(df)) or saved_dfs[-1],
    )
    cleaned = wide_files.WideBars.clean(spark, write_files(tmp_path, contents))
    assert "+4" not in str([df.collect() for df in saved_dfs])
    assert 60.0 in tuple(cleaned.rows.filter("symbol = 'A'").first())
    cleaned.write(f"{tmp_path}/out")
    x_values = [
        [
            line.rpartition(",")[2]
            for line in csv_lines(f"{tmp_path}/out/symbol={symbol}")
        ]
        for symbol in "AB"
    ]
    assert x_values == [["x", "60.0"], ["x", "6e1", "no"]]
