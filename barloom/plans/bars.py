"""Jobs for cleaning, inspecting and exporting bars."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_ORDER, OHLCV_COLUMNS
from barloom.operators import bar_files, bar_store, cleaning
from barloom.operators.features import nullify_non_finite_bars
from barloom.operators.series import (
    Series,
    SeriesLayout,
    make_repartition_step,
    make_join_step,
    make_row_number_step,
)
from barloom.sources.csv_files import (
    FILE_ORDER,
    bar_folder,
    cleaned_bar_folder,
    read_lines,
    add_file_order,
)
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.tables import read_table, read_text_table, read_stored_bars
from barloom.sources.versioned import overwrite_table

# The theta sketch keeps the 2^14 smallest hashes: exact below that cardinality, and within about 1% above it.
_SKETCH_SIZE_LOG2 = 14


def read_bar_file_lines(
    spark: SparkSession, data_dir: str, csv_dir: str | None
) -> DataFrame:
    """Read CSV lines from ``csv_dir`` if given, otherwise from the ``bar_files`` table."""
    if csv_dir:
        return bar_files.parse_file_lines(read_lines(spark, csv_dir)).drop("header")
    return bar_files.parse_whole_files(
        read_text_table(spark, data_dir, "bar_files")
    ).drop("header")


def scan_bar_files(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Load CSV files as strings, resolving columns from each file's header.

    No values are parsed and no rows are dropped. ``row_no`` preserves line order, so each row can be traced
    to its source file.
    """
    return bar_files.extract_text_bars(read_bar_file_lines(spark, data_dir, csv_dir))


def bar_file_report(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Report each file's row count and any reason cleaning or scoring would reject it, without writing output."""
    return (
        read_bar_file_lines(spark, data_dir, csv_dir)
        .groupBy("symbol")
        .agg(
            (F.max("row_no") + 1).alias("n_rows"),
            F.min(bar_files.cleaning_rejection_reason()).alias("cleaning_fault"),
            F.min(bar_files.scoring_rejection_reason()).alias("scoring_fault"),
        )
    )


def clean_bar_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    csv_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Rewrite raw CSV files as typed, sorted, deduplicated files, and return their rows.

    A file with a missing column or malformed date is rejected entirely and listed in ``failed_files``. Training
    and scoring jobs can use ``out_dir`` as their data folder.
    """
    folder = resolve_output_folder(spark, out_dir, "clean_bar_files")
    lines = materialize(read_bar_file_lines(spark, data_dir, csv_dir))
    layout = SeriesLayout.measure(lines)
    failed = overwrite_table(
        bar_files.find_invalid_files(
            lines, bar_files.cleaning_rejection_reason(date_format)
        ),
        f"{folder}/failed_files",
    )
    steps = make_join_step(failed, "left_anti"), partial(
        bar_files.clean_bars, date_format=date_format
    )
    output = cleaned_bar_folder(folder)
    output.write(
        layout.apply(lines, *steps, make_repartition_step(BAR_ORDER)),
        BAR_ORDER,
        replacing=True,
    )
    return layout.apply(output.read(spark), make_row_number_step(BAR_ORDER)).select(
        "symbol", "pos", *BAR_ORDER
    )


def clean_bars(
    spark: SparkSession, data_dir: str, date_format: str | None = None
) -> DataFrame:
    """Parse raw records into typed bars with a row number per symbol.

    Rows with an unparseable date or value are dropped, and bars are deduplicated after parsing. Dates are
    yyyy-MM-dd unless ``date_format`` specifies another Spark datetime pattern.
    """
    layout = SeriesLayout.measure(read_table(spark, data_dir, "raw_bars"))
    steps = partial(cleaning.clean_bars, date_format=date_format), make_row_number_step(
        BAR_ORDER
    )
    return layout.apply(read_text_table(spark, data_dir, "raw_bars"), *steps).select(
        "symbol", "pos", *BAR_ORDER
    )


def quarantine_bad_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write rows rejected by cleaning to a quarantine table for follow-up with the data provider.

    Rows keep their raw values, along with the first invalid column and whether it was blank or malformed.
    """
    rejected = cleaning.get_rejected_bars(read_text_table(spark, data_dir, "raw_bars"))
    return overwrite_table(
        rejected,
        f"{resolve_output_folder(spark, out_dir, 'quarantine_bad_bars')}/quarantine",
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts per symbol: invalid dates, invalid values, duplicates and clean bars sum to the input."""
    return cleaning.build_cleaning_report(read_text_table(spark, data_dir, "raw_bars"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct symbol and bar counts from valid raw rows without deduplicating them.

    The estimates use theta sketches, which are insensitive to row order and duplicates.
    """

    def estimate_distinct_count(*columns: str) -> Column:
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_SIZE_LOG2)
        )

    return (
        cleaning.valid_bars(read_text_table(spark, data_dir, "raw_bars"))
        .groupBy(F.trunc("ts", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct_count("symbol").alias("approx_symbols"),
            estimate_distinct_count("symbol", *BAR_ORDER).alias("approx_bars"),
        )
    )


def distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored bars, and number the conflicting variants that share a timestamp."""
    deduplicated = bar_store.distinct_bars(read_table(spark, data_dir, "price_bars"))
    return deduplicated.select(
        "symbol",
        "ts",
        "variant_no",
        *OHLCV_COLUMNS,
        "copies",
        "n_variants",
        "first_loaded_at",
    )


def export_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Export the stored bars as CSV for tools outside Spark, optionally filtered to ``symbols``.

    Returns the full export as read back, with line numbers. Numeric precision and time of day are preserved.
    A hot series is split across several files, ordered by file name.
    """
    bars = nullify_non_finite_bars(read_stored_bars(spark, data_dir))
    layout = SeriesLayout.measure(bars)
    selected_bars = (
        bars if symbols is None else bars.filter(F.col("symbol").isin(list(symbols)))
    )
    output = bar_folder(f"{resolve_output_folder(spark, out_dir, 'export_bars')}/bars")
    output.write(
        layout.apply(selected_bars, make_repartition_step(BAR_ORDER)), BAR_ORDER
    )

    def add_line_numbers(lines: DataFrame, series: Series) -> DataFrame:
        return series.number(add_file_order(lines), FILE_ORDER, "line_no").select(
            "symbol", "line_no", *BAR_ORDER
        )

    return layout.apply(output.read(spark), add_line_numbers)
