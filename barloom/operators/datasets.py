"""Build training data from feature rows: labeling, chronological splitting, scaling and sequences."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from barloom.columns import (
    DEFAULT_FEATURES,
    FEATURES,
    LOOKBACK,
    TEST,
    TRAIN,
    FeatureSet,
)
from barloom.functions import scaling
from barloom.operators.features import (
    feature_rows_with_next_close,
    feature_vector,
    make_feature_step,
)
from barloom.operators.series import Series, SeriesLayout, Step, spread
from barloom.sources.folders import materialize

# Columns with a min/max range in the scaler table. The close range is fitted on the label.
SCALED_COLUMNS = (*FEATURES, "close")

# Minimum training rows per series for a model that must do more than reproduce its features.
MIN_TRAIN_ROWS = 30

# A fitted range narrower than this is floating-point noise around a constant.
_MIN_SCALER_RANGE = 1e-9


def train_size(n_rows_col: str) -> Column:
    """Return the number of leading rows used for training: 80% of the series, rounded down."""
    return F.expr(f"4 * ({n_rows_col}) div 5")


def has_sequences_in_both_splits(n_rows_col: str = "n_rows") -> Column:
    """Check whether a series has enough feature rows for both a train and a test sequence."""
    return (train_size(n_rows_col) > LOOKBACK) & (
        F.col(n_rows_col) - train_size(n_rows_col) > LOOKBACK
    )


def split(rows: DataFrame, series: Series) -> DataFrame:
    """Step: split each series chronologically into train and test, adding ``feature_no``, ``n_rows`` and ``split``."""
    numbered_df = series.renumber(rows, "pos", "feature_no", total="n_rows")
    return numbered_df.withColumn(
        "split",
        F.when(F.col("feature_no") <= train_size("n_rows"), TRAIN).otherwise(TEST),
    )


def make_same_row_label_step(features: FeatureSet) -> Step:
    """Create a step that builds and splits feature rows, using each row's own target as ``label``.

    The label can be derived from ``ma5`` and four lags, so its errors do not measure forecast accuracy.
    """
    return lambda bars, series: split(
        make_feature_step(features)(bars, series), series
    ).withColumn("label", F.col(features.target))


label_with_same_row_close = make_same_row_label_step(DEFAULT_FEATURES)


def next_close_rows(bars: DataFrame, series: Series) -> DataFrame:
    """Step: build and split feature rows for forecasting, using the next bar's close as ``label``."""
    labeled_df = feature_rows_with_next_close(bars, series).filter(
        F.col("next_close").isNotNull()
    )
    return split(labeled_df, series).withColumnRenamed("next_close", "label")


@dataclass(frozen=True)
class TrainingSet:
    """Labeled train and test rows, materialized once and reused across model fits."""

    bars: DataFrame
    layout: SeriesLayout
    rows: DataFrame

    @classmethod
    def build(
        cls, bars: DataFrame, label_step: Step, length_filter: Column | None = None
    ) -> TrainingSet:
        """Apply :func:`label_with_same_row_close` or :func:`next_close_rows`, optionally dropping short series."""
        layout = SeriesLayout.measure(bars)
        rows = layout.apply(bars, spread, label_step)
        return cls(
            bars,
            layout,
            materialize(rows if length_filter is None else rows.filter(length_filter)),
        )

    @property
    def train_rows(self) -> DataFrame:
        return self.rows.filter(F.col("split") == TRAIN)


def _min_max_aggregates(features: Sequence[str]) -> dict[str, Column]:
    return {
        f"_{stat}_{name}": F.expr(f"{stat}({name})")
        for name in (*features, "label")
        for stat in ("min", "max")
    }


def _to_scalers(min_max_df: DataFrame, features: Sequence[str]) -> DataFrame:
    def upper_bound_sql(name: str) -> str:
        return f"if(_max_{name} - _min_{name} < {_MIN_SCALER_RANGE}, _min_{name}, _max_{name})"

    return min_max_df.selectExpr(
        *(
            name
            for name in min_max_df.columns
            if not name.startswith(("_min_", "_max_"))
        ),
        f"array({', '.join(f'_min_{name}' for name in features)}) as feature_min",
        f"array({', '.join(map(upper_bound_sql, features))}) as feature_max",
        "_min_label as target_min",
        f"{upper_bound_sql('label')} as target_max",
    )


def fit_scalers(rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit per-symbol feature and ``label`` ranges in the ``saved_scalers`` format, with row count ``n_fitted``."""
    aggregates = [
        aggregate.alias(name)
        for name, aggregate in _min_max_aggregates(features).items()
    ]
    return _to_scalers(
        rows.groupBy("symbol").agg(F.count("*").alias("n_fitted"), *aggregates),
        features,
    )


def add_fitted_scalers(
    rows: DataFrame, series: Series, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Step: add the same min/max ranges as :func:`fit_scalers` to each row."""
    return _to_scalers(
        series.with_totals(rows, _min_max_aggregates(features)), features
    )


def scaler_ranges() -> Column:
    """Return a row's scalers as an array of (``column_name``, ``min_value``, ``max_value``) structs."""
    min_values, max_values = (
        F.array_append(f"feature_{stat}", F.col(f"target_{stat}"))
        for stat in ("min", "max")
    )
    names = F.lit(list(SCALED_COLUMNS))
    return F.arrays_zip(
        names.alias("column_name"),
        min_values.alias("min_value"),
        max_values.alias("max_value"),
    )


def scaled_features(features: Sequence[str] = FEATURES) -> Column:
    """Return a row's features as an array, min-max scaled using its scaler columns."""
    min_values = F.col("feature_min")
    max_values = F.col("feature_max")
    # These expressions support codegen, whereas Spark would interpret ``transform`` for every value.
    return F.array(
        *(
            scaling.min_max_scale(F.col(name), min_values[index], max_values[index])
            for index, name in enumerate(features)
        )
    )


def target_range() -> Column:
    """Return the factor that converts scaled units to price units."""
    return scaling.span(F.col("target_min"), F.col("target_max"))


def scale_target(price_col: str) -> Column:
    """Min-max scale a price column using the label's range."""
    return scaling.min_max_scale(
        F.col(price_col), F.col("target_min"), F.col("target_max")
    )


def unscale_target(scaled_col: str) -> Column:
    """Convert a scaled column back to price units, inverting :func:`scale_target`."""
    return scaling.inverse_min_max_scale(
        F.col(scaled_col), F.col("target_min"), F.col("target_max")
    )


def build_sequences(
    rows: DataFrame,
    series: Series,
    gap: int = 1,
    within_split: bool = False,
    features: Sequence[str] = FEATURES,
    unscaled: bool = False,
) -> DataFrame:
    """Step: add ``steps``, a lookback sequence of scaled feature vectors, oldest first.

    The sequence ends ``gap`` rows before the current row, and ``step_positions`` holds its bar
    positions. Rows with incomplete sequences are dropped. With ``within_split``, so are rows whose
    sequence starts in the other split. Scaler columns are required unless ``unscaled`` is set;
    unscaled sequences can be shared by networks with different scalers.
    """
    offsets = range(gap + LOOKBACK - 1, gap - 1, -1)

    def add_sequences(df: DataFrame, window: WindowSpec) -> DataFrame:
        def lag_array(name: str) -> Column:
            return F.array(*(F.lag(name, offset).over(window) for offset in offsets))

        return df.withColumns(
            {"steps": lag_array("_scaled"), "step_positions": lag_array("pos")}
        )

    if "feature_no" not in rows.columns:
        rows = series.renumber(rows, "pos", "feature_no")
    vector = feature_vector(features) if unscaled else scaled_features(features)
    vectors_df = rows.withColumn("_scaled", vector).drop(
        *features, "feature_min", "feature_max"
    )
    sequences_df = series.rolling(
        vectors_df, ["pos"], add_sequences, offsets[0], position="feature_no"
    ).drop("_scaled")
    split_offset = (
        F.when(F.col("split") == TEST, train_size("n_rows")).otherwise(0)
        if within_split
        else 0
    )
    return sequences_df.filter(F.col("feature_no") - offsets[0] > split_offset)


def training_sequences(
    rows: DataFrame, series: Series, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Step: build sequences and ``label_scaled`` for a same-close network, fitting scalers on the whole series."""
    sequences_df = build_sequences(
        add_fitted_scalers(rows, series, features),
        series,
        within_split=True,
        features=features,
    )
    return sequences_df.withColumn("label_scaled", scale_target("label"))
