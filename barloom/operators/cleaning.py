"""Parse, validate and deduplicate text bars: rows with string ``bar_date`` and OHLCV columns, plus any others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.columns import BAR_ORDER, OHLCV_COLUMNS
from barloom.functions.values import (
    prevent_inlining,
    is_blank,
    parse_date,
    parse_number,
)
from barloom.operators.series import Series, distinct

TEXT_COLUMNS = ("bar_date", *OHLCV_COLUMNS)


def bar_date(text: Column, date_format: str | None = None) -> Column:
    """Trim and parse a bar's date using the Spark pattern ``date_format``, or yyyy-MM-dd by default."""
    return (
        F.try_to_date(F.trim(text), date_format)
        if date_format
        else parse_date(F.trim(text))
    )


def _parse_columns(date_format: str | None = None) -> dict[str, Column]:
    return {
        "ts": bar_date(F.col("bar_date"), date_format),
        **{name: parse_number(F.col(name)) for name in OHLCV_COLUMNS},
    }


def parse_bars(text_bars: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse each row's date into ``ts`` and its OHLCV values into doubles. Unparseable values become null."""
    parsed = F.struct(
        *(value.alias(name) for name, value in _parse_columns(date_format).items())
    )
    passthrough_cols = [name for name in text_bars.columns if name not in TEXT_COLUMNS]
    return text_bars.withColumn("_typed", prevent_inlining(parsed)).select(
        *passthrough_cols, "_typed.*"
    )


def valid_bars(text_bars: DataFrame, date_format: str | None = None) -> DataFrame:
    """Return typed rows whose date and OHLCV values all parse successfully, including duplicates."""
    return parse_bars(text_bars, date_format).dropna(subset=list(BAR_ORDER))


def clean_bars(
    text_bars: DataFrame, series: Series, date_format: str | None = None
) -> DataFrame:
    """Return each symbol's valid, deduplicated bars. Runs as a per-series step.

    Conflicting bars for the same date are all retained.
    """
    return distinct(
        valid_bars(text_bars, date_format).select("symbol", *BAR_ORDER), series
    )


def get_rejected_bars(text_bars: DataFrame) -> DataFrame:
    """Return invalid rows unchanged, adding the first ``bad_column``, its ``reason`` and the error count ``n_bad``."""

    def build_parse_error(name: str, parsed: Column) -> Column:
        reason = F.when(is_blank(F.col(name)), "blank").otherwise("malformed")
        return F.when(
            parsed.isNull(),
            F.struct(F.lit(name).alias("bad_column"), reason.alias("reason")),
        )

    errors = [
        build_parse_error(name, parsed)
        for name, parsed in zip(TEXT_COLUMNS, _parse_columns().values())
    ]
    return (
        text_bars.filter(F.coalesce(*errors).isNotNull())
        .withColumn("_faults", F.array_compact(F.array(*errors)))
        .selectExpr(
            *text_bars.columns,
            "_faults[0].bad_column as bad_column",
            "_faults[0].reason as reason",
            "bigint(size(_faults)) as n_bad",
        )
    )


def build_cleaning_report(text_bars: DataFrame) -> DataFrame:
    """Count rejected, duplicate and retained rows per symbol in a single pass over the input."""
    bar = F.when(
        F.expr(" and ".join(f"{name} is not null" for name in BAR_ORDER)),
        F.struct(*OHLCV_COLUMNS),
    )
    by_bar = (
        parse_bars(text_bars)
        .groupBy("symbol", "ts", bar.alias("bar"))
        .agg(F.count("*").alias("copies"))
    )
    by_date = by_bar.groupBy("symbol", "ts").agg(
        F.sum("copies").alias("n_in"),
        F.expr("sum(if(bar is null, 0, copies))").alias("n_valid"),
        F.count("bar").alias("n_out"),
    )
    clean_date = F.when(F.col("n_out") > 0, F.col("ts"))
    return by_date.groupBy("symbol").agg(
        F.sum("n_in").alias("rows_in"),
        F.expr("sum(if(ts is null, n_in, 0))").alias("bad_date_rows"),
        F.expr("sum(if(ts is null, 0, n_in - n_valid))").alias("bad_value_rows"),
        F.expr("sum(n_valid - n_out)").alias("duplicate_rows"),
        F.sum("n_out").alias("rows_out"),
        F.count_if(F.col("n_out") > 1).alias("conflict_dates"),
        F.min(clean_date).alias("first_ts"),
        F.max(clean_date).alias("last_ts"),
    )
