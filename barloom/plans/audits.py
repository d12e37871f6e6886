"""Feature audits that inform whether and how to train."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.columns import FEATURES, LOOKBACK, OHLCV_COLUMNS
from barloom.functions.metrics import rmse
from barloom.functions.values import any_of
from barloom.operators import datasets, features
from barloom.operators.series import make_join_step, apply_per_series
from barloom.sources.folders import materialize
from barloom.sources.tables import read_table, read_stored_bars

# Absolute tolerances for floating-point comparisons.
_PRICE_TOLERANCE = 1e-6
_THRESHOLD_TOLERANCE = 1e-7

_FEATURE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's expected row and sequence counts, and whether they are sufficient for training."""

    def count_sequences(row_count_col: str) -> Column:
        return F.greatest(F.col(row_count_col) - LOOKBACK, F.lit(0))

    return (
        apply_per_series(read_stored_bars(spark, data_dir), features.all_rows)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_bars"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_if(any_of(map(F.isnull, OHLCV_COLUMNS))).alias("n_incomplete"),
            F.count_if(features.is_complete()).alias("n_features"),
        )
        .withColumn("n_train", datasets.train_size("n_features"))
        .withColumn("n_test", F.col("n_features") - F.col("n_train"))
        .withColumns(
            {
                "n_train_sequences": count_sequences("n_train"),
                "n_test_sequences": count_sequences("n_test"),
                "n_scoring_sequences": count_sequences("n_features"),
                "trainable": datasets.has_sequences_in_both_splits("n_features"),
            }
        )
    )


def leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demonstrate target leakage by reconstructing the close from ``ma5`` and four lags.

    The result always matches the same-row close, making same-row error metrics meaningless. It matches the
    next bar's close only by chance.
    """
    reconstructed_close = F.expr(
        "5 * ma5 - (close_lag_1 + close_lag_2 + close_lag_3 + close_lag_4)"
    )
    return (
        apply_per_series(
            read_stored_bars(spark, data_dir), features.feature_rows_with_next_close
        )
        .filter(F.col("next_close").isNotNull())
        .groupBy("symbol")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(
                F.abs(reconstructed_close - F.col("close")) <= _PRICE_TOLERANCE
            ).alias("same_row_hits"),
            F.count_if(
                F.abs(reconstructed_close - F.col("next_close")) <= _PRICE_TOLERANCE
            ).alias("next_row_hits"),
            rmse(F.col("next_close"), reconstructed_close).alias("next_row_rmse"),
        )
    )


def scaler_drift(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Count values outside the saved scaler range, per symbol and column.

    The network was not trained on such inputs, so rising counts indicate that it needs retraining.
    """
    scalers = read_table(spark, model_dir or data_dir, "saved_scalers")
    ranges = scalers.select("symbol", datasets.scaler_ranges().alias("ranges"))
    is_below_min = F.col("range.min_value") - F.col("value") > _THRESHOLD_TOLERANCE
    is_above_max = F.col("value") - F.col("range.max_value") > _THRESHOLD_TOLERANCE
    return (
        apply_per_series(
            read_stored_bars(spark, data_dir),
            features.feature_rows,
            make_join_step(ranges),
        )
        .select(
            "symbol",
            "ts",
            "ranges",
            F.posexplode(F.array(*datasets.SCALED_COLUMNS)).alias("place", "value"),
        )
        .withColumn("range", F.col("ranges")[F.col("place")])
        .groupBy("symbol", "range.column_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_below_min).alias("n_below"),
            F.count_if(is_above_max).alias("n_above"),
            F.max(F.when(is_below_min | is_above_max, F.col("ts"))).alias(
                "last_outside_ts"
            ),
        )
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate quantiles of each feature for the train and test splits, across all symbols.

    A pooled model will perform poorly where the two distributions differ significantly.
    """
    probabilities = ", ".join(map(str, _FEATURE_QUANTILES.values()))

    def summarize_feature(name: str) -> Column:
        return F.expr(
            f"struct('{name}' as feature, min({name}) as min_value, max({name}) as max_value, "
            f"percentile_approx({name}, array({probabilities}), {_QUANTILE_ACCURACY}) as quantiles)"
        )

    quantiles = [
        F.col("quantiles")[index].alias(name)
        for index, name in enumerate(_FEATURE_QUANTILES)
    ]
    return (
        apply_per_series(
            read_stored_bars(spark, data_dir), datasets.label_with_same_row_close
        )
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.array(*map(summarize_feature, FEATURES)).alias("features"),
        )
        .select("split", "n_rows", F.inline("features"))
        .select("feature", "split", "n_rows", "min_value", *quantiles, "max_value")
    )


def approx_time_cutoff(
    spark: SparkSession, data_dir: str, train_share: float = 0.8
) -> DataFrame:
    """Estimate a global train/test cutoff time, and count each symbol's rows on either side of it.

    Per-symbol splits can leak data: a pooled model may train on dates in another symbol's test split.
    """
    times = materialize(
        apply_per_series(
            read_stored_bars(spark, data_dir), features.feature_rows
        ).select("symbol", "ts")
    )
    # The estimate depends on merge order, so collect it once and reuse it as a literal.
    estimate = times.agg(
        F.percentile_approx("ts", train_share, _QUANTILE_ACCURACY).cast("string")
    ).first()[0]
    cutoff = F.lit(estimate).cast("timestamp_ntz")
    return times.groupBy("symbol", cutoff.alias("cutoff_ts")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("ts") <= cutoff).alias("n_train"),
        F.count_if(F.col("ts") > cutoff).alias("n_test"),
    )
