"""Streaming jobs for quote payloads and price bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import BAR_ORDER, DEFAULT_FEATURES, OHLCV_COLUMNS
from barloom.models import linear
from barloom.operators import cleaning, quotes
from barloom.operators.feature_store import FeatureStore
from barloom.operators.features import is_complete
from barloom.operators.frames import get_last_rows
from barloom.operators.predictions import LATEST_COUNT
from barloom.sources.folders import materialize, resolve_output_folder
from barloom.sources.versioned import Table
from barloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerSettings,
    snapshot_linear_models,
    write_stream_to_table,
    repartition_to_cores,
    deduplicate_stream,
)

_CLEAN_BAR_SCHEMA = ", ".join(
    ["symbol string, ts date", *(f"{name} double" for name in OHLCV_COLUMNS)]
)
_LATEST_PREDICTIONS_SCHEMA = "symbol string, latest array<struct<pos:bigint,ts:timestamp_ntz,actual:double,predicted:double>>"
_PREDICTION_COLUMNS = ("pos", "ts", "actual", "predicted")


def stream_refresh_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert bars from incoming payloads into a table that retains every quoted date.

    The latest fetch takes precedence regardless of arrival order, so batches are upserted without reading the table.
    Payloads without a time series are counted in ``skipped_payloads``.
    """
    folder = resolve_output_folder(spark, out_dir, "stream_refresh_bars")
    schema = f"{_CLEAN_BAR_SCHEMA}, fetch_id bigint, fetched_at timestamp_ntz"
    bars_table = Table(
        spark, f"{folder}/bars", ["symbol", "ts"], schema, precedence=quotes.FETCH_ORDER
    )
    skipped_table = Table(spark, f"{folder}/skipped_payloads")

    def process_batch(payloads: DataFrame, batch_id: int) -> DataFrame:
        payloads = repartition_to_cores(payloads)
        counts = payloads.groupBy("symbol", quotes.status().alias("status")).agg(
            F.count("*").alias("n_skipped")
        )
        skipped_table.add(counts.filter(F.col("status") != quotes.OK), batch_id)
        return quotes.newest_bars(quotes.valid_bars(quotes.snapshots(payloads)))

    write_stream_to_table(
        pace.read(spark, data_dir, "quote_payloads"), bars_table, process_batch, pace
    )
    return bars_table.read().select("symbol", *BAR_ORDER, "fetch_id")


def stream_clean_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Append valid bars to the clean table, deduplicating across micro-batches."""
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir, 'stream_clean_bars')}/clean_bars",
        schema=_CLEAN_BAR_SCHEMA,
    )
    valid_df = cleaning.valid_bars(pace.read(spark, data_dir, "raw_bars")).select(
        "symbol", *BAR_ORDER
    )
    write_stream_to_table(
        deduplicate_stream(valid_df), table, lambda batch_df, _: batch_df, pace
    )
    return table.read()


def stream_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Update the feature table incrementally. Late bars are inserted in order and subsequent rows are recomputed."""
    store = FeatureStore(
        spark, f"{resolve_output_folder(spark, out_dir, 'stream_features')}/features"
    )
    write_stream_to_table(
        pace.read(spark, data_dir, "price_bars"),
        store.table,
        lambda bars, _: store.rewritten_by(bars),
        pace,
    )
    return store.features()


def stream_latest_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the ten latest linear model predictions per symbol for display."""
    folder = resolve_output_folder(spark, out_dir, "stream_latest_predictions")
    snapshot = snapshot_linear_models(spark, model_dir or data_dir)
    if snapshot.card.pooled or snapshot.card.features != DEFAULT_FEATURES:
        raise ValueError(
            "This stream needs one model per symbol, trained on the default features"
        )
    models = snapshot.table.select("symbol", "intercept", "weights")
    store = FeatureStore(spark, f"{folder}/features")
    latest_table = Table(
        spark, f"{folder}/latest_predictions", ["symbol"], _LATEST_PREDICTIONS_SCHEMA
    )

    def score_latest_rows(df: DataFrame) -> DataFrame:
        latest_df = get_last_rows(
            df.filter(is_complete()), ["symbol"], ["pos"], LATEST_COUNT
        ).join(models, "symbol")
        scored_df = latest_df.withColumns(
            {"actual": F.col("close"), "predicted": linear.prediction()}
        )
        return scored_df.select("symbol", *_PREDICTION_COLUMNS)

    def aggregate_latest(candidates: DataFrame, symbols: DataFrame) -> DataFrame:
        newest_first = F.sort_array(
            F.collect_list(F.struct(*_PREDICTION_COLUMNS)), asc=False
        )
        latest_by_symbol = candidates.groupBy("symbol").agg(
            F.slice(newest_first, 1, LATEST_COUNT).alias("latest")
        )
        return symbols.join(latest_by_symbol, "symbol", "left")

    def process_batch(bars: DataFrame, batch_id: int) -> DataFrame:
        rewritten_df = store.apply(bars, batch_id)
        start_positions = rewritten_df.groupBy("symbol").agg(
            F.min("pos").alias("first_rewritten")
        )
        affected_symbols = start_positions.join(models, "symbol", "left_semi")
        existing_df = latest_table.read().select("symbol", F.inline("latest"))
        unchanged_df = (
            existing_df.join(affected_symbols, "symbol")
            .filter("pos < first_rewritten")
            .drop("first_rewritten")
        )
        merged_df = materialize(
            aggregate_latest(
                score_latest_rows(rewritten_df).unionByName(unchanged_df),
                affected_symbols,
            )
        )
        # Late bars can invalidate recent rows, leaving fewer than ten predictions; backfill from history.
        needs_backfill = F.expr(
            f"coalesce(array_size(latest), 0) < {LATEST_COUNT} and first_rewritten > 1"
        )
        backfill_symbols = merged_df.filter(needs_backfill).select("symbol")
        if backfill_symbols.isEmpty():
            return merged_df.select("symbol", "latest")
        history = store.table.newest(
            store.table.history().join(backfill_symbols, "symbol", "left_semi")
        )
        backfilled_df = aggregate_latest(score_latest_rows(history), backfill_symbols)
        return (
            merged_df.filter(~needs_backfill)
            .select("symbol", "latest")
            .unionByName(backfilled_df)
        )

    write_stream_to_table(
        pace.read(spark, data_dir, "price_bars"), latest_table, process_batch, pace
    )
    exploded_df = latest_table.read().select(
        "symbol", F.posexplode("latest").alias("place", "item")
    )
    return exploded_df.selectExpr(
        "symbol",
        "bigint(place + 1) as recency",
        "item.ts",
        "item.actual",
        "item.predicted",
    )
