"""A persistent feature table, updated incrementally with new and late-arriving bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from barloom.columns import BAR_ORDER, FEATURE_TABLE_COLUMNS, INDICATORS, OHLCV_COLUMNS
from barloom.operators.features import (
    WARM_UP_ROWS,
    add_indicators,
    nullify_non_finite_bars,
    is_complete,
)
from barloom.operators.frames import get_last_rows
from barloom.operators.series import (
    Series,
    SeriesLayout,
    make_join_step,
    apply_per_series,
)
from barloom.sources.folders import materialize
from barloom.sources.versioned import Table

# Break ties between identical bars by load time.
_ORDER = (*BAR_ORDER, "loaded_at")
_BAR_SCHEMA = ", ".join(
    [
        "pos bigint, ts timestamp_ntz",
        *(f"{name} double" for name in OHLCV_COLUMNS),
        "loaded_at timestamp_ntz",
    ]
)
_SCHEMA = ", ".join(
    [
        "symbol string",
        _BAR_SCHEMA,
        *(f"{name} double" for name in INDICATORS),
        "changed_at timestamp_ntz",
    ]
)

# Bars cached per symbol: the next row's feature lookback, doubled to allow for slightly late bars.
_TAIL_ROWS = 2 * WARM_UP_ROWS

# Maximum number of symbols in an IN filter, which lets the scan skip other symbols' files.
_MAX_FILTER_SYMBOLS = 1_000


class FeatureStore:
    """Store every bar with its position and indicators, upserted by symbol and position.

    Incomplete rows are stored too, because later rows need them as history. Since a series only
    grows, a row that a late bar makes incomplete is simply overwritten. ``changed_at`` is the latest
    load time among the bars that a row's features depend on.

    A second table caches each symbol's most recent bars (its tail), so the history is scanned only
    when a bar arrives too late for the tail to cover its lookback.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, keys=("symbol", "pos"), schema=_SCHEMA)
        self._tails = Table(
            spark,
            f"{path}_tails",
            ["symbol"],
            f"symbol string, tail array<struct<{_BAR_SCHEMA}>>",
        )

    def features(self) -> DataFrame:
        """Return the complete feature rows, equivalent to a full rebuild from all bars applied so far."""
        return self.table.read().filter(is_complete()).select(*FEATURE_TABLE_COLUMNS)

    def missing(self, bars: DataFrame, loaded_since: Column) -> DataFrame:
        """Return bars loaded at or after ``loaded_since`` that are not stored, counting duplicates separately."""
        dfs = nullify_non_finite_bars(bars), self.table.read()
        incoming_df, stored_df = (
            df.filter(F.col("loaded_at") >= loaded_since).select("symbol", *_ORDER)
            for df in dfs
        )
        return incoming_df.exceptAll(stored_df)

    def apply(self, bars: DataFrame, version: int | None = None) -> DataFrame:
        """Insert a batch of bars, unless this version was already applied, and return the rows written."""
        return self.table.add(lambda: self.rewritten_by(bars), version)

    def rewritten_by(self, bars: DataFrame) -> DataFrame:
        """Return the rows to upsert for a batch, recomputing each series from its earliest new timestamp."""
        new_bars = nullify_non_finite_bars(bars).select("symbol", *_ORDER)
        latest_version = self.table.latest_version()
        if latest_version is None:
            return apply_per_series(
                new_bars.withColumn("settled", F.lit(0)), _recompute_indicators
            )
        # The tails table lags one version behind, so a failure between the two writes loses no data.
        self._tails.add(
            lambda: self._tails_after(self.table.written_in(latest_version)),
            latest_version,
        )
        return apply_per_series(
            materialize(self._with_stored_bars(new_bars)), _recompute_indicators
        )

    def _tails_after(self, written_df: DataFrame) -> DataFrame:
        last_rows_df = get_last_rows(written_df, ["symbol"], ["pos"], _TAIL_ROWS)
        updates_df = last_rows_df.groupBy("symbol").agg(
            F.sort_array(F.collect_list(F.struct("pos", *_ORDER))).alias("fresh")
        )
        first_pos = F.col("fresh")[0]["pos"]
        last_pos = F.element_at("fresh", -1)["pos"]
        retained_bars = F.filter(
            "tail",
            lambda bar: (bar["pos"] < first_pos) & (bar["pos"] > last_pos - _TAIL_ROWS),
        )
        tail = F.coalesce(F.concat(retained_bars, "fresh"), "fresh").alias("tail")
        return updates_df.join(self._tails.read(), "symbol", "left").select(
            "symbol", tail
        )

    def _with_stored_bars(self, new_bars: DataFrame) -> DataFrame:
        """Union new bars with the stored bars to recompute and their lookback; ``settled`` counts unaffected rows."""
        earlier_bars = F.filter("tail", lambda bar: bar["ts"] < F.col("first_new_ts"))
        starts_df = materialize(
            new_bars.groupBy("symbol")
            .agg(F.min("ts").alias("first_new_ts"))
            .join(self._tails.read(), "symbol", "left")
            .withColumn(
                "settled", F.coalesce(F.array_max(earlier_bars["pos"]), F.lit(0))
            )
        )
        needs_history = F.expr(
            f"coalesce(tail[0].pos, 1) > greatest(settled - {WARM_UP_ROWS} + 1, 1)"
        )
        settled_counts_df = starts_df.filter(~needs_history).select("symbol", "settled")
        stored_df = starts_df.filter(~needs_history).select(
            "symbol", "settled", F.inline("tail")
        )
        if late_symbols := [
            row.symbol
            for row in starts_df.filter(needs_history)
            .select("symbol")
            .take(_MAX_FILTER_SYMBOLS + 1)
        ]:
            history_df = self.table.history()
            history_df = (
                history_df.filter(F.col("symbol").isin(late_symbols))
                if len(late_symbols) <= _MAX_FILTER_SYMBOLS
                else history_df
            )
            late_counts_df, late_stored_df = self._from_history(
                history_df, starts_df.filter(needs_history).drop("tail", "settled")
            )
            settled_counts_df = settled_counts_df.union(late_counts_df)
            stored_df = stored_df.union(late_stored_df.select(*stored_df.columns))
        required_df = stored_df.filter(
            F.col("pos") > F.col("settled") - WARM_UP_ROWS
        ).drop("pos")
        return required_df.unionByName(
            apply_per_series(new_bars, make_join_step(settled_counts_df))
        )

    def _from_history(
        self, history_df: DataFrame, starts_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        layout = SeriesLayout.measure(history_df)
        # An insert can only move a position's timestamp earlier, so superseded rows do not affect the result.
        positions_df = (
            layout.lookup(history_df.select("symbol", "pos", "ts"), starts_df)
            .filter("ts < first_new_ts")
            .select("symbol", "pos")
            .unionByName(starts_df.select("symbol", F.lit(0).alias("pos")))
        )
        settled_counts_df = materialize(
            positions_df.groupBy("symbol").agg(F.max("pos").alias("settled"))
        )
        tails = layout.lookup(history_df, settled_counts_df).filter(
            F.col("pos") > F.col("settled") - WARM_UP_ROWS
        )
        return settled_counts_df, self.table.newest(tails)


def _recompute_indicators(tails: DataFrame, series: Series) -> DataFrame:
    def add_window_columns(df: DataFrame, window: WindowSpec) -> DataFrame:
        changed_at = F.max("loaded_at").over(window.rowsBetween(-WARM_UP_ROWS, 0))
        return add_indicators(df.withColumn("changed_at", changed_at), window)

    position_offset = F.greatest(F.col("settled") - WARM_UP_ROWS, F.lit(0))
    return (
        series.rolling(tails, _ORDER, add_window_columns, WARM_UP_ROWS)
        .withColumn("pos", F.col("pos") + position_offset)
        .filter("pos > settled")
        .select("symbol", "pos", *_ORDER, *INDICATORS, "changed_at")
    )
