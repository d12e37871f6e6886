"""Tests for CSV ingestion and export."""

from pathlib import Path

import pytest

from barloom.plans import bars, evaluation
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_bars,
    query_duckdb,
    csv_lines,
    day,
    settings,
    read_output_rows,
    read_table_rows,
    write_tables,
)

HEADER = "Date,open,high,low,close,volume"


@pytest.fixture(scope="module")
def csv_dir(odd_dir, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("csv")
    for file in read_table_rows(odd_dir, "bar_files"):
        (directory / file["file_name"]).write_bytes(file["csv_text"].encode())
    return str(directory)


def test_scan_bar_files(spark, data_dir):
    assert_same_rows(
        bars.scan_bar_files(spark, data_dir), brute_force.scan_files(data_dir)
    )


def test_clean_bar_files(spark, data_dir):
    assert_same_rows(
        bars.clean_bar_files(spark, data_dir),
        brute_force.clean_files(data_dir),
        rtol=0,
        atol=0,
    )


def test_directory_scan_matches_table_scan_when_files_span_partitions(
    spark, odd_dir, csv_dir, hot_series
):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        assert_same_rows(
            bars.scan_bar_files(spark, "", csv_dir), brute_force.scan_files(odd_dir)
        )


def test_reports_failed_files_and_cleans_valid_files(spark, odd_dir, csv_dir, out_dir):
    assert_same_rows(
        bars.clean_bar_files(spark, "", out_dir, csv_dir),
        brute_force.clean_files(odd_dir),
    )
    assert dict(
        read_output_rows(spark, f"{out_dir}/failed_files", "symbol", "reason")
    ) == {
        "N25": "bad_date",
        **dict.fromkeys(["a.b", "N19", "N21", "X_daily.csv"], "missing_column"),
    }
    header, *lines = csv_lines(f"{out_dir}/clean/symbol=007")
    assert header == HEADER and len(lines) == 30 and lines == sorted(lines)


def test_bar_file_report(spark, odd_dir):
    report = {
        row.symbol: row[1:] for row in bars.bar_file_report(spark, odd_dir).collect()
    }
    assert len(report) == len(read_table_rows(odd_dir, "bar_files"))
    assert sum(row[0] for row in report.values()) == len(
        brute_force.scan_files(odd_dir)
    )
    assert [
        report[symbol] for symbol in ("007", "a.b", "N19", "N20", "N25", "N45")
    ] == [
        (30, None, None),
        (20, "missing_column", None),
        (0, "missing_column", "missing_column"),
        (0, None, None),
        (31, "bad_date", "bad_date"),
        (60, None, "bad_number"),
    ]


def test_cleaning_rerun_overwrites_previous_output(spark, tmp_path, out_dir):
    def run_cleaning(run_name: str, **line_by_symbol: str):
        files = [
            (f"{symbol}_daily.csv", day(0), f"{HEADER}\n{line}")
            for symbol, line in line_by_symbol.items()
        ]
        return bars.clean_bar_files(
            spark, write_tables(tmp_path / run_name, bar_files=files), out_dir
        )

    run_cleaning("first", A="2030-01-01,1,2,1,2,10", B="2030-01-01,1,2,1,2,10")
    # The malformed date is synthetic test data.
    rerun_df = run_cleaning(
        "second", A='2030-01-02,1.50,2,1,2,"1,200"', B="yesterday,1,2,1,2,10"
    )
    assert [row.symbol for row in rerun_df.collect()] == ["A"]
    assert csv_lines(f"{out_dir}/clean/symbol=A") == [
        HEADER,
        "2030-01-02,1.5,2.0,1.0,2.0,1200",
    ]
    assert csv_lines(f"{out_dir}/clean/symbol=B") == [HEADER]


def test_supports_custom_date_format(spark, tmp_path):
    files = [
        (
            "A_daily.csv",
            day(0),
            f"{HEADER}\n 02/01/2030 ,1,2,1,2,10\n31/12/2029,1,2,1,2,10",
        )
    ]
    raw_rows = [
        ("A", date, "1", "2", "1", "2", "10", day(0))
        for date in ("02/01/2030", "31/12/2029", "31/02/2030")
    ]
    data_dir = write_tables(tmp_path, bar_files=files, raw_bars=raw_rows)
    for clean_fn in (bars.clean_bar_files, bars.clean_bars):
        cleaned_df = clean_fn(spark, data_dir, date_format="dd/MM/yyyy")
        assert_same_rows(
            cleaned_df.select("pos", "ts"), [(1, day(-1).date()), (2, day(1).date())]
        )


def test_export_bars_is_lossless(spark, data_dir):
    expected = query_duckdb(data_dir, "numbered_bars").rename_columns(
        {"pos": "line_no"}
    )
    exported_df = bars.export_bars(spark, data_dir)
    assert_same_rows(exported_df, expected.select(exported_df.columns), rtol=0, atol=0)


def test_skewed_series_exports_to_multiple_files_ordered_by_name(
    spark, odd_dir, out_dir, hot_series
):
    bars.export_bars(spark, odd_dir, out_dir)
    lines = csv_lines(f"{out_dir}/bars/symbol=HOT")
    timestamps = [line.partition(",")[0] for line in lines if line != HEADER]
    assert lines.count(HEADER) > 1 and timestamps == sorted(timestamps)
    assert csv_lines(f"{out_dir}/bars/symbol=FLAT")[:2] == [
        HEADER,
        "2030-01-01,12.34,12.34,12.34,12.34,100",
    ]


def test_reexport_overwrites_only_selected_symbol_partitions(spark, tmp_path, out_dir):
    def write_price_bars(close: float) -> str:
        return write_tables(
            tmp_path / str(close),
            price_bars=make_bars("A", [close]) + make_bars("B", [close]),
        )

    bars.export_bars(spark, write_price_bars(1.0), out_dir)
    original_b_files = list(Path(out_dir, "bars/symbol=B").iterdir())
    reexported_df = bars.export_bars(
        spark, write_price_bars(2.0), out_dir, symbols=["A"]
    )
    assert (
        dict(reexported_df.select("symbol", "close").collect()) == {"A": 2.0, "B": 1.0}
        and reexported_df.count() == 2
    )
    assert list(Path(out_dir, "bars/symbol=B").iterdir()) == original_b_files


def test_reexport_overwrites_only_selected_model_type_partition(
    spark, tmp_path, out_dir
):
    def write_predictions(symbols: str, predicted: float) -> str:
        rows = [
            (symbol, model_type, day(n), None, predicted, day(9))
            for symbol in symbols
            for model_type in ("lstm", "x")
            for n in (1.5, 1)
        ]
        return write_tables(tmp_path / symbols, past_predictions=rows)

    evaluation.export_predictions(spark, write_predictions("AB", 1.0), out_dir)
    reexported_df = evaluation.export_predictions(
        spark, write_predictions("A", 2.0), out_dir, model_type="lstm"
    )
    assert set(
        map(tuple, reexported_df.select("model_type", "symbol", "predicted").collect())
    ) == {
        ("lstm", "A", 2.0),
        ("x", "A", 1.0),
        ("x", "B", 1.0),
    }
    assert csv_lines(f"{out_dir}/predictions/model_type=lstm/symbol=A") == [
        "Date,Actual,Predicted",
        "2030-01-02,,2.0",
        "2030-01-02 12:00:00,,2.0",
    ]
