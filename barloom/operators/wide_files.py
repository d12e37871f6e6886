"""Clean CSV bar files while preserving intraday timestamps and extra columns.

Extra columns may vary by symbol. A column that is empty in all of a symbol's rows is treated as absent for
that symbol. A column whose non-empty values are all numeric is one of the symbol's numeric ``extras``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import (
    BAR_HEADER,
    BAR_ORDER,
    DATE_HEADER,
    OHLCV_COLUMNS,
    FeatureSet,
)
from barloom.functions.values import (
    all_of,
    prevent_inlining,
    is_blank,
    parse_number,
    parse_time,
)
from barloom.operators import bar_files
from barloom.operators.features import zero_unused_extras
from barloom.operators.series import SeriesLayout, distinct, make_repartition_step
from barloom.session import conf_default
from barloom.sources.csv_files import CsvFolder
from barloom.sources.folders import materialize_keys, materialize

# Every extra column header in a folder becomes part of the query plan, so exceeding this limit is an error.
MAX_EXTRA_COLUMNS = 500

# Spark's default open cost is 4 MB per file, which would limit each task to 32 small files.
_MANY_FILES_PER_TASK = "spark.sql.files.openCostInBytes", "256k"


def _get_extra_headers(lines: DataFrame) -> tuple[str, ...]:
    """Return the headers other than the six standard ones, ordered by their position in the files."""
    extras = F.posexplode(F.array_except("header", F.lit(list(BAR_HEADER)))).alias(
        "place", "title"
    )
    positions = (
        lines.filter("row_no < 0")
        .select(extras)
        .groupBy("title")
        .agg(F.min("place").alias("place"))
    )
    header_rows = (
        positions.orderBy("place", "title").limit(MAX_EXTRA_COLUMNS + 1).collect()
    )
    if len(header_rows) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_EXTRA_COLUMNS} different extra columns"
        )
    return tuple(row.title for row in header_rows)


def _headers_where(conditions: dict[str, Column]) -> Column:
    matches = (F.when(condition, header) for header, condition in conditions.items())
    return F.array_compact(F.array(*matches).cast("array<string>"))


def _numeric_column_name(text_col: str) -> str:
    """Return the name of the column that stores an extra's parsed values for symbols where it is numeric."""
    return f"{text_col}_number"


def _typed(lines: DataFrame) -> DataFrame:
    """Parse each line into a bar, the ``header`` and ``cells`` of its extras, and any ``fault`` that rejects its file.

    If the six standard columns come first, they are sliced off both arrays to avoid storing their raw text.
    """
    standard_cols_first = (F.array_min("places") == 0) & (
        F.array_max("places") == len(BAR_HEADER) - 1
    )
    start = F.when(standard_cols_first, len(BAR_HEADER) + 1).otherwise(1)
    raw_fields = F.struct(
        F.trim(bar_files.get_cell(DATE_HEADER)).alias("time"),
        *(bar_files.get_cell(name).alias(name) for name in OHLCV_COLUMNS),
        *(
            F.slice(name, start, F.col("width")).alias(name)
            for name in ("header", "cells")
        ),
        bar_files.is_missing_columns(BAR_HEADER).alias("lacks_column"),
    )
    raw_df = lines.select(
        "symbol", "row_no", prevent_inlining(raw_fields).alias("texts")
    ).select("symbol", "row_no", "texts.*")
    is_malformed_time = F.col("ts").isNull() & ~is_blank(F.col("time"))
    reason = (
        F.when(F.col("lacks_column"), "missing_column")
        .when(is_malformed_time, "bad_date")
        .alias("fault")
    )
    numeric_cols = (parse_number(F.col(name)).alias(name) for name in OHLCV_COLUMNS)
    timestamped_df = raw_df.withColumn("ts", parse_time(F.col("time")))
    return timestamped_df.select(
        "symbol", "row_no", "ts", *numeric_cols, "header", "cells", reason
    )


@dataclass(frozen=True)
class WideBars:
    """The cleaned ``rows`` of a CSV folder, with ``cells`` mapping each extra header to its text column.

    A symbol's numeric extras are stored as numbers instead, and are only cast to strings on write.
    ``extras`` has one row per symbol with valid files, and ``failed`` has the rejection ``reason`` for the rest.
    """

    rows: DataFrame
    cells: dict[str, str]
    extras: DataFrame
    failed: DataFrame
    layout: SeriesLayout

    @classmethod
    def clean(cls, spark: SparkSession, csv_dir: str) -> WideBars:
        """Read the CSV files, drop rows with missing or unparseable values, and deduplicate."""
        with conf_default(spark, *_MANY_FILES_PER_TASK):
            typed = materialize(_typed(bar_files.read_csv_lines(spark, csv_dir)))
        layout = SeriesLayout.measure(typed)
        columns = {
            header: f"cell_{index}"
            for index, header in enumerate(_get_extra_headers(typed))
        }
        failed = materialize(
            bar_files.find_invalid_files(
                typed.filter("fault is not null"), F.col("fault")
            )
        )
        accepted_lines = (
            typed if failed.isEmpty() else layout.lookup(typed, failed, "left_anti")
        )
        text_cols = (
            bar_files.get_cell(header).alias(name) for header, name in columns.items()
        )
        valid = accepted_lines.select("symbol", *BAR_ORDER, *text_cols).dropna(
            subset=list(BAR_ORDER)
        )

        parsed = {header: parse_number(F.col(name)) for header, name in columns.items()}
        present = {header: F.count(name) > 0 for header, name in columns.items()}
        numeric = {
            header: present[header] & (F.count(parsed[header]) == F.count(name))
            for header, name in columns.items()
        }
        profile = _headers_where(present).alias("filled"), _headers_where(
            numeric
        ).alias("extras")
        profile = materialize_keys(
            valid.groupBy("symbol").agg(F.count("*").alias("n_valid"), *profile),
            max(1, len(columns)),
        )
        null_checks = (
            F.col(name).isNotNull() | ~F.array_contains("filled", header)
            for header, name in columns.items()
        )
        extra_cols = []
        for header, name in columns.items():
            is_numeric = F.array_contains("extras", header)
            extra_cols.append(F.when(~is_numeric, F.col(name)).alias(name))
            extra_cols.append(
                F.when(is_numeric, parsed[header]).alias(_numeric_column_name(name))
            )
        complete = layout.lookup(valid, profile).filter(
            all_of([F.lit(True), *null_checks])
        )
        rows = materialize(
            layout.apply(complete.select("symbol", *BAR_ORDER, *extra_cols), distinct)
        )
        symbols = (
            accepted_lines.filter("row_no < 0")
            .select("symbol")
            .distinct()
            .join(profile, "symbol", "left")
        )
        extras = symbols.select(
            "symbol", F.coalesce("extras", F.array()).alias("extras")
        )
        return cls(rows, columns, extras, failed, layout)

    def write(self, path: str) -> None:
        """Write the rows as CSV, partitioned by symbol and sorted by ascending time, overwriting existing files."""
        schema = {"ts": "timestamp_ntz", **dict.fromkeys(OHLCV_COLUMNS, "double")}
        schema |= dict.fromkeys(self.cells.values(), "string")
        output = CsvFolder(path, (*BAR_HEADER, *self.cells), schema)
        text_cols = (
            F.coalesce(F.col(_numeric_column_name(name)).cast("string"), name).alias(
                name
            )
            for name in self.cells.values()
        )
        formatted = self.rows.select("symbol", *BAR_ORDER, *text_cols)
        output.write(
            self.layout.apply(formatted, make_repartition_step(list(schema))),
            list(schema),
            replacing=True,
        )

    def lacking(self, required: DataFrame) -> DataFrame:
        """Return the symbols missing any of the ``extras`` listed for them in ``required``."""
        joined = self.extras.join(
            required.select("symbol", F.col("extras").alias("needed")), "symbol"
        )
        return joined.filter(F.size(F.array_except("needed", "extras")) > 0).select(
            "symbol"
        )

    def bars(self, features: FeatureSet, required: DataFrame) -> DataFrame:
        """Return bars with the extra columns of ``features``, zeroing those not listed for a symbol in ``required``."""
        parsed = {
            header: F.coalesce(_numeric_column_name(name), parse_number(F.col(name)))
            for header, name in self.cells.items()
        }
        extra_cols = (
            parsed.get(header, F.lit(None).cast("double")).alias(name)
            for name, header in features.titles.items()
        )
        bars = self.rows.select("symbol", *BAR_ORDER, *extra_cols)
        if not features.extras:
            return bars
        return zero_unused_extras(
            self.layout.lookup(bars, required.select("symbol", "extras"), "left"),
            features,
        )
