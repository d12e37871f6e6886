"""Skew-aware ordered operations on each series of a table.

``Window.partitionBy("symbol")`` is the cheapest plan for regular series, but it sends all rows of
a hot symbol to one task. Order-dependent code is therefore written as *steps*: functions of
``(rows, series)`` that use the :class:`Series` interface. A :class:`SeriesLayout` detects hot series
and runs the steps twice: with plain windows on regular series, and block by block on hot ones.
Both strategies produce the same rows, and a table without hot series uses only the first.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barloom.session import MIN_SPLIT_ROWS, get_parallelism
from barloom.sources.folders import materialize, get_shared_root

Step = Callable[[DataFrame, "Series"], DataFrame]
WindowStep = Callable[[DataFrame, WindowSpec], DataFrame]

# Expected sample size for the shortest series worth splitting.
_SAMPLE_ROWS = 500

# Blocks per task-sized range of a hot series. Using several lets round-robin assignment balance the tasks.
_BLOCKS_PER_TASK = 4

# Target rows per task in stages that widen rows, and the cap on their task count as a multiple of the parallelism.
_WIDE_TASK_ROWS = 200_000
_MAX_TASK_FACTOR = 32


def _ascending(order_by: Sequence[str]) -> list[Column]:
    return [F.asc_nulls_last(name) for name in order_by]


def _nullify_non_leader_rows(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, F.when(F.col("_leads"), F.col(column))).drop(
        "_leads"
    )


class Series(ABC):
    """Per-series operations available to a step. ``order_by`` always sorts ascending with nulls last.

    ``n_hot`` is the number of series whose lookups use a broadcast join.
    """

    keys: tuple[str, ...]
    n_hot: int

    @abstractmethod
    def spread(self, rows: DataFrame) -> DataFrame:
        """Size partitions for later windows by row count. Spark uses compressed bytes, which ignores row growth."""

    @abstractmethod
    def gather(self, rows: DataFrame) -> DataFrame:
        """Co-locate each series if it fits in a partition, so ``distinct`` and later windows share one shuffle."""

    @abstractmethod
    def number(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        position: str = "pos",
        total: str | None = None,
    ) -> DataFrame:
        """Add a 1-based row number per series as ``position``, and optionally the series row count as ``total``."""

    @abstractmethod
    def renumber(
        self,
        rows: DataFrame,
        old_position: str,
        position: str,
        total: str | None = None,
    ) -> DataFrame:
        """Apply :meth:`number` ordered by ``old_position``, a row number that has gaps after filtering."""

    @abstractmethod
    def rolling(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        window_step: WindowStep,
        preceding: int,
        following: int = 0,
        position: str = "pos",
    ) -> DataFrame:
        """Apply window functions that look at most ``preceding`` rows back and ``following`` rows ahead.

        ``position`` is a contiguous row number in ``order_by`` order; it is added if missing.
        """

    @abstractmethod
    def carry_forward(
        self, rows: DataFrame, order_by: Sequence[str], column: str
    ) -> DataFrame:
        """Forward-fill nulls in a column with the last non-null value, with unbounded lookback."""

    @abstractmethod
    def with_totals(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        """Add series-level aggregates to every row."""

    @abstractmethod
    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table that has at most one row per series."""

    @abstractmethod
    def lookup_once(
        self, rows: DataFrame, lookup_df: DataFrame, column: str, position: str = "pos"
    ) -> DataFrame:
        """Run an inner :meth:`lookup`, populating the large ``column`` only in the first row of each series or block.

        Rows produced by :meth:`rolling` with the same ``position`` are not reshuffled.
        """

    @abstractmethod
    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter out series that this step does not process, where a predicate can identify them."""

    @abstractmethod
    def distribute(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Repartition for writing, so each series is in one partition or range-partitioned across several."""


@dataclass(frozen=True)
class WholeSeries(Series):
    """Keeps each series in one partition, so any chain of operations shares a single shuffle."""

    keys: tuple[str, ...] = ("symbol",)
    n_rows: int = 0
    n_hot = 0

    def _window(self, order_by: Sequence[str]) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*_ascending(order_by))

    def spread(self, rows: DataFrame) -> DataFrame:
        if self.n_rows <= _WIDE_TASK_ROWS:
            return rows
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = math.ceil(self.n_rows / _WIDE_TASK_ROWS / n_cores) * n_cores
        return rows.repartition(
            min(n_partitions, _MAX_TASK_FACTOR * get_parallelism(rows.sparkSession)),
            *self.keys,
        )

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(get_parallelism(rows.sparkSession), *self.keys)

    def number(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        position: str = "pos",
        total: str | None = None,
    ) -> DataFrame:
        window = self._window(order_by)
        new_cols = {position: F.row_number().over(window).cast("bigint")}
        if total:
            series_window = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            new_cols[total] = F.count("*").over(series_window)
        return rows.withColumns(new_cols)

    def renumber(
        self,
        rows: DataFrame,
        old_position: str,
        position: str,
        total: str | None = None,
    ) -> DataFrame:
        return self.number(rows, [old_position], position, total)

    def rolling(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        window_step: WindowStep,
        preceding: int,
        following: int = 0,
        position: str = "pos",
    ) -> DataFrame:
        if position not in rows.columns:
            rows = self.number(rows, order_by, position)
        return window_step(rows, self._window(order_by))

    def carry_forward(
        self, rows: DataFrame, order_by: Sequence[str], column: str
    ) -> DataFrame:
        running_window = self._window(order_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return rows.withColumn(
            column, F.last(column, ignorenulls=True).over(running_window)
        )

    def with_totals(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        series_window = Window.partitionBy(*self.keys)
        return rows.withColumns(
            {
                name: agg_expr.over(series_window)
                for name, agg_expr in aggregates.items()
            }
        )

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return rows.join(lookup_df, list(self.keys), how)

    def lookup_once(
        self, rows: DataFrame, lookup_df: DataFrame, column: str, position: str = "pos"
    ) -> DataFrame:
        flagged = rows.withColumn(
            "_leads", F.row_number().over(self._window(["pos"])) == 1
        )
        # A sort-merge join preserves the window's ordering regardless of which side is smaller.
        return _nullify_non_leader_rows(
            self.lookup(flagged, lookup_df.hint("merge")), column
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        return df

    def distribute(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        return self.gather(rows)


@dataclass(frozen=True)
class SplitSeries(Series):
    """Splits each series across many tasks as contiguous blocks of roughly equal size.

    Every broadcast table has one row per hot series or per block. A layout has at most two hot
    series and about ten blocks per task, regardless of data size. The ``_block`` and ``_task``
    columns are retained between steps, and the layout drops both at the end.
    """

    keys: tuple[str, ...]
    is_hot: Column
    block_rows: int
    n_hot: int

    def _sorted_blocks(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Range-partition and sort rows into one ``_block`` per task, each with consecutive ``_serial`` values.

        Range bounds come from a random sample, so the result is materialized before it is reused.
        """
        ordered = self.distribute(rows.drop("_task"), order_by).sortWithinPartitions(
            *self.keys, *_ascending(order_by)
        )
        id_cols = {
            "_block": F.spark_partition_id(),
            "_serial": F.monotonically_increasing_id(),
        }
        return materialize(ordered.withColumns(id_cols))

    def _dealt_out(self, blocks: DataFrame) -> DataFrame:
        """Assign each series' blocks to partitions round-robin. Later windows over the blocks reuse this shuffle."""
        n_partitions = get_parallelism(blocks.sparkSession)
        partition_id = F.pmod(
            F.col("_block").cast("bigint") + F.hash(*self.keys), F.lit(n_partitions)
        ).cast("int")
        return blocks.withColumn("_task", partition_id).repartitionById(
            n_partitions, "_task"
        )

    def _block_of(self, position: str, offset: int = 0) -> Column:
        return F.expr(f"greatest({position} + {offset}, 0) div {self.block_rows}")

    def _within_block(self, position: str) -> WindowSpec:
        return Window.partitionBy("_block", *self.keys, "_task").orderBy(position)

    def _earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )

    def _numbered(
        self,
        blocks: DataFrame,
        block_sizes: DataFrame,
        position: str,
        total: str | None,
    ) -> DataFrame:
        """Convert ``_serial`` to a per-series row number, using each block's row count ``n`` and ``first`` serial."""
        rows_before = F.coalesce(F.sum("n").over(self._earlier_blocks()), F.lit(0))
        new_cols = [(rows_before + 1 - F.col("first")).alias("_offset")]
        if total:
            new_cols.append(
                F.sum("n").over(Window.partitionBy(*self.keys)).alias(total)
            )
        return (
            blocks.join(
                F.broadcast(block_sizes.select(*self.keys, "_block", *new_cols)),
                [*self.keys, "_block"],
            )
            .withColumn(position, F.col("_serial") + F.col("_offset"))
            .drop("_serial", "_offset")
        )

    def spread(self, rows: DataFrame) -> DataFrame:
        return rows

    def gather(self, rows: DataFrame) -> DataFrame:
        return rows

    def number(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        position: str = "pos",
        total: str | None = None,
    ) -> DataFrame:
        blocks = self._sorted_blocks(rows, order_by)
        block_sizes = blocks.groupBy(*self.keys, "_block").agg(
            F.count("*").alias("n"), F.min("_serial").alias("first")
        )
        return self._numbered(blocks, block_sizes, position, total).drop("_block")

    def renumber(
        self,
        rows: DataFrame,
        old_position: str,
        position: str,
        total: str | None = None,
    ) -> DataFrame:
        if "_task" not in rows.columns:
            rows = self._dealt_out(
                rows.withColumn("_block", self._block_of(old_position))
            )
        # Block counts and later aggregates reread these rows, so materialize to avoid recomputing upstream windows.
        blocks = materialize(
            rows.withColumn(
                "_serial", F.row_number().over(self._within_block(old_position))
            ).drop("_task")
        )
        block_sizes = blocks.groupBy(*self.keys, "_block").agg(
            F.count("*").alias("n"), F.lit(1).alias("first")
        )
        return self._numbered(blocks, block_sizes, position, total)

    def rolling(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        window_step: WindowStep,
        preceding: int,
        following: int = 0,
        position: str = "pos",
    ) -> DataFrame:
        if position not in rows.columns:
            rows = self.number(rows, order_by, position)
        # Replicate boundary rows to every block whose window frames include them, then drop the copies.
        target_blocks = F.sequence(
            self._block_of(position, -following), self._block_of(position, preceding)
        )
        replicated = self._dealt_out(
            rows.withColumn("_block", F.explode(target_blocks))
        )
        return window_step(replicated, self._within_block(position)).filter(
            F.col("_block") == self._block_of(position)
        )

    def carry_forward(
        self, rows: DataFrame, order_by: Sequence[str], column: str
    ) -> DataFrame:
        blocks = self._sorted_blocks(rows, order_by)
        last_non_null = F.max_by(
            column, F.when(F.col(column).isNotNull(), F.col("_serial"))
        )
        fill_values = (
            blocks.groupBy(*self.keys, "_block")
            .agg(last_non_null.alias("_carried"))
            .withColumn(
                "_carried",
                F.last("_carried", ignorenulls=True).over(self._earlier_blocks()),
            )
        )
        running_window = self._within_block("_serial").rowsBetween(
            Window.unboundedPreceding, 0
        )
        return (
            self._dealt_out(blocks)
            .join(F.broadcast(fill_values), [*self.keys, "_block"])
            .withColumn(
                column,
                F.coalesce(
                    F.last(column, ignorenulls=True).over(running_window), "_carried"
                ),
            )
            .drop("_serial", "_carried")
        )

    def with_totals(
        self, rows: DataFrame, aggregates: Mapping[str, Column]
    ) -> DataFrame:
        agg_exprs = [agg_expr.alias(name) for name, agg_expr in aggregates.items()]
        return self.lookup(rows, rows.groupBy(*self.keys).agg(*agg_exprs))

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return rows.join(F.broadcast(self.narrow(lookup_df)), list(self.keys), how)

    def lookup_once(
        self, rows: DataFrame, lookup_df: DataFrame, column: str, position: str = "pos"
    ) -> DataFrame:
        if "_task" not in rows.columns:
            rows = self._dealt_out(rows.withColumn("_block", self._block_of(position)))
        flagged = rows.withColumn(
            "_leads", F.row_number().over(self._within_block(position)) == 1
        )
        return _nullify_non_leader_rows(self.lookup(flagged, lookup_df), column)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.filter(self.is_hot)

    def distribute(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        # Break ties by source partition ID, so large numbers of duplicate rows do not skew one partition.
        range_cols = [*self.keys, *_ascending(order_by), "_source"]
        return (
            rows.withColumn("_source", F.spark_partition_id())
            .repartitionByRange(get_parallelism(rows.sparkSession), *range_cols)
            .drop("_source")
        )


def _series_key(keys: Sequence[str]) -> Column:
    """Return a column identifying each series. A single key is left unhashed to allow predicate pushdown."""
    return F.col(keys[0]) if len(keys) == 1 else F.xxhash64(*keys)


@dataclass(frozen=True)
class SeriesLayout:
    """Records which series of a table are hot (skewed). Reusable for any table derived from it."""

    keys: tuple[str, ...] = ("symbol",)
    hot: tuple = ()
    block_rows: int = MIN_SPLIT_ROWS.default
    n_rows: int = 0

    @classmethod
    def measure(
        cls, rows: DataFrame, keys: Sequence[str] = ("symbol",)
    ) -> SeriesLayout:
        """Detect series larger than half an average partition. Keys must be non-null.

        Row counts are estimated from a sample of the key columns. The estimate affects only the plan,
        never the result. Hot series require the shared folder, so this fails fast on a cluster without one
        configured, even if no series is hot yet.
        """
        get_shared_root(rows.sparkSession)
        max_hot_series = 2 * get_parallelism(rows.sparkSession)
        min_rows = MIN_SPLIT_ROWS.get(rows.sparkSession)
        fraction = min(1.0, _SAMPLE_ROWS / min_rows)
        top_counts = (
            rows.select(_series_key(keys).alias("series"))
            .sample(fraction, seed=0)
            .rollup("series")
            .agg(
                F.grouping("series").alias("is_total"),
                (F.count("*") / fraction).alias("length"),
            )
            .filter(F.col("length") > min_rows)
            .orderBy(F.desc("is_total"), F.desc("length"))
            .limit(1 + max_hot_series)
            .collect()
        )
        n_rows = int(top_counts[0].length) if top_counts else 0
        skew_threshold = max(min_rows, n_rows // max_hot_series)
        hot_keys = tuple(
            row.series for row in top_counts[1:] if row.length > skew_threshold
        )
        return cls(
            tuple(keys), hot_keys, max(1, skew_threshold // _BLOCKS_PER_TASK), n_rows
        )

    def apply(self, rows: DataFrame, *steps: Step) -> DataFrame:
        """Apply the steps in order to every series in ``rows``."""

        def run_steps(df: DataFrame, series: Series) -> DataFrame:
            for step in steps:
                df = step(df, series)
            return df

        if not self.hot:
            return run_steps(rows, WholeSeries(self.keys, self.n_rows))
        is_hot = _series_key(self.keys).isin(*self.hot)
        regular_df = run_steps(
            rows.filter(~is_hot), WholeSeries(self.keys, self.n_rows)
        )
        hot_df = run_steps(
            rows.filter(is_hot),
            SplitSeries(self.keys, is_hot, self.block_rows, len(self.hot)),
        )
        return regular_df.unionByName(hot_df.drop("_block", "_task"))

    def lookup(
        self, rows: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a lookup table on the series keys, avoiding skew from hot series."""
        return self.apply(rows, make_join_step(lookup_df, how))


def spread(rows: DataFrame, series: Series) -> DataFrame:
    """Size partitions ahead of windows that make each row much wider or more expensive to process."""
    return series.spread(rows)


def distinct(rows: DataFrame, series: Series) -> DataFrame:
    """Deduplicate the rows of each series."""
    return series.gather(rows).distinct()


def make_row_number_step(order_by: Sequence[str]) -> Step:
    """Return a step that adds a per-series row number as ``pos``."""
    return lambda rows, series: series.number(rows, order_by)


def make_join_step(lookup_df: DataFrame, how: str = "inner") -> Step:
    """Return a step that joins a lookup table with at most one row per series."""
    return lambda rows, series: series.lookup(rows, lookup_df, how)


def make_repartition_step(order_by: Sequence[str]) -> Step:
    """Return a step that repartitions rows for writing."""
    return lambda rows, series: series.distribute(rows, order_by)


def apply_per_series(
    rows: DataFrame, *steps: Step, keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Detect hot series in ``rows`` and apply the steps to every series."""
    return SeriesLayout.measure(rows, keys).apply(rows, *steps)
