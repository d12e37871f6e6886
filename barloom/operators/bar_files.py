"""Parse and validate CSV bar files using each file's own header.

Files from a table or a directory are parsed into a *lines* DataFrame with ``symbol``, ``row_no``, the file's
``header`` names and the line's ``cells``. Data rows are numbered from 0. The header is row -1, so files with no
data rows can still be validated and reported. Jobs that need only the six standard columns can drop ``header``,
since their indices are stored in ``places``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_HEADER, BAR_ORDER, DATE_HEADER, OHLCV_COLUMNS
from barloom.functions import csv_text
from barloom.functions.values import (
    any_of,
    prevent_inlining,
    empty_as_null,
    is_blank,
    parse_plain_number,
)
from barloom.operators import cleaning
from barloom.operators.series import Series, distinct, apply_per_series
from barloom.sources.csv_files import FILE_ORDER, read_by_size, symbol_from_file_name


def _with_header(df: DataFrame, header: Column) -> DataFrame:
    """Add ``header``, ``width`` (column count) and ``places`` (indices of the six standard columns, -1 if missing)."""
    indices = F.array(
        *(
            F.array_position("header", column_name).cast("int") - 1
            for column_name in BAR_HEADER
        )
    )
    return df.withColumn("header", header).withColumns(
        {"places": indices, "width": F.size("header")}
    )


def _parse_lines(numbered: DataFrame, row_no: Column) -> DataFrame:
    cells = prevent_inlining(csv_text.split_cells(F.col("line"))).alias("cells")
    return numbered.select(
        "symbol",
        row_no.cast("bigint").alias("row_no"),
        "header",
        "places",
        "width",
        cells,
    )


def _explode_line_arrays(line_arrays: DataFrame) -> DataFrame:
    with_header = _with_header(
        line_arrays, csv_text.parse_header(F.coalesce(F.get("lines", 0), F.lit("")))
    )
    numbered = with_header.select(
        "*", F.posexplode_outer("lines").alias("line_no", "line")
    )
    return _parse_lines(numbered, F.coalesce("line_no", F.lit(0)) - 1)


def parse_whole_files(files: DataFrame) -> DataFrame:
    """Parse whole files, stored as rows of ``file_name`` and ``csv_text``, into lines."""
    line_arrays = files.select(
        symbol_from_file_name().alias("symbol"),
        csv_text.split_lines(F.col("csv_text")).alias("lines"),
    )
    return _explode_line_arrays(line_arrays)


def parse_file_lines(file_lines: DataFrame) -> DataFrame:
    """Parse the output of ``read_lines``. Files do not need to fit in a single task."""

    def add_line_no_and_header(df: DataFrame, series: Series) -> DataFrame:
        numbered = series.number(df, FILE_ORDER, "line_no").filter(
            "line is not null or line_no = 1"
        )
        header = F.when(
            F.col("line_no") == 1, csv_text.parse_header(F.coalesce("line", F.lit("")))
        )
        return _with_header(
            series.with_totals(numbered, {"names": F.max(header)}), F.col("names")
        )

    return _parse_lines(
        apply_per_series(
            file_lines, add_line_no_and_header, keys=["symbol", "file_name"]
        ),
        F.col("line_no") - 2,
    )


def read_csv_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's CSV files into lines. Files that are read whole need no shuffle to attach their header."""
    small_files, remaining_lines = read_by_size(spark, directory)
    lines = parse_file_lines(remaining_lines)
    return (
        lines
        if small_files is None
        else _explode_line_arrays(small_files.filter("size(lines) > 0")).unionByName(
            lines
        )
    )


def _column_index(column_name: str) -> Column:
    """Return the index of the first header column with this name, or -1 if it is missing."""
    if column_name in BAR_HEADER:
        return F.col("places")[BAR_HEADER.index(column_name)]
    return F.array_position("header", column_name).cast("int") - 1


def get_cell(column_name: str) -> Column:
    """Return a data row's raw value for the named column, or null if it is empty or missing."""
    return F.when(
        F.col("row_no") >= 0, empty_as_null(F.get("cells", _column_index(column_name)))
    )


def _text_cells() -> list[Column]:
    return [
        get_cell(column_name).alias(alias)
        for column_name, alias in zip(BAR_HEADER, cleaning.TEXT_COLUMNS)
    ]


def _has_date() -> Column:
    return _column_index(DATE_HEADER) >= 0


def is_missing_columns(column_names: tuple[str, ...]) -> Column:
    return any_of(_column_index(column_name) < 0 for column_name in column_names)


def find_invalid_files(lines: DataFrame, rejection_reason: Column) -> DataFrame:
    """Return the ``symbol`` of each file that has an invalid line, with one rejection ``reason`` per file."""
    return (
        lines.groupBy("symbol")
        .agg(F.min(rejection_reason).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def extract_text_bars(lines: DataFrame) -> DataFrame:
    """Return one unparsed bar per data row, with ``row_no`` and ``has_date`` (whether the file has a date column)."""
    return lines.filter("row_no >= 0").select(
        "symbol", "row_no", _has_date().alias("has_date"), *_text_cells()
    )


def cleaning_rejection_reason(date_format: str | None = None) -> Column:
    """Return the reason a line causes its entire file to be rejected for cleaning, or null if there is none."""
    date = get_cell(DATE_HEADER)
    has_invalid_date = ~is_blank(date) & cleaning.bar_date(date, date_format).isNull()
    return F.when(is_missing_columns(BAR_HEADER), "missing_column").when(
        has_invalid_date, "bad_date"
    )


def clean_bars(
    lines: DataFrame, series: Series, date_format: str | None = None
) -> DataFrame:
    """Return each file's valid, deduplicated bars. Runs as a per-series step.

    Extra columns must be non-empty and are part of the deduplication key.
    """
    width = F.col("width")
    standard_indices = F.col("places")
    extra_cells = F.filter(
        F.slice("cells", 1, width),
        lambda _, index: ~F.array_contains(standard_indices, index),
    )
    extras = F.when(width > len(BAR_HEADER), extra_cells).otherwise(F.array())
    rows = lines.filter((F.col("row_no") >= 0) & (F.size("cells") >= width))
    valid = cleaning.valid_bars(
        rows.select("symbol", extras.alias("extras"), *_text_cells()), date_format
    )
    return distinct(valid.filter(~F.array_contains("extras", "")), series).select(
        "symbol", *BAR_ORDER
    )


def scoring_rejection_reason() -> Column:
    """Return the reason a line prevents its entire file from being scored uncleaned, or null if there is none."""
    has_extra_columns = F.col("width") != len(OHLCV_COLUMNS) + _has_date().cast("int")
    has_invalid_date = (
        get_cell(DATE_HEADER).isNotNull()
        & cleaning.bar_date(get_cell(DATE_HEADER)).isNull()
    )
    has_invalid_number = any_of(
        get_cell(name).isNotNull() & parse_plain_number(get_cell(name)).isNull()
        for name in OHLCV_COLUMNS
    )
    return (
        F.when(is_missing_columns(OHLCV_COLUMNS), "missing_column")
        .when(has_extra_columns, "extra_column")
        .when(has_invalid_date, "bad_date")
        .when(has_invalid_number, "bad_number")
    )


def parse_uncleaned_bars(lines: DataFrame) -> DataFrame:
    """Return typed rows in file order, labelled by date, or by row number if the file has no date column."""
    label = F.when(F.col("has_date"), F.trim("bar_date")).otherwise(
        F.col("row_no").cast("string")
    )
    numeric_cols = [
        parse_plain_number(F.col(name)).alias(name) for name in OHLCV_COLUMNS
    ]
    return extract_text_bars(lines).select(
        "symbol", "row_no", label.alias("row_label"), *numeric_cols
    )
