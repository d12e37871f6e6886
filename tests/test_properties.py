"""Property-based tests on generated tables."""

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barloom.columns import FEATURES, OHLCV_COLUMNS
from barloom.operators import cleaning
from barloom.operators.features import feature_rows
from barloom.operators.series import SeriesLayout
from tests import brute_force
from tests.odd_tables import EDGE_CASE_DATES, EDGE_CASE_NUMBERS
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_bars,
    day,
    few_large_examples,
)

CLOSES = st.integers(0, 99).map(
    lambda cents: {97: None, 98: float("nan"), 99: 0.0}.get(cents, 5 + cents / 100)
)


@few_large_examples
@given(
    st.lists(st.lists(CLOSES, min_size=40, max_size=70), min_size=3, max_size=3),
    st.integers(1, 30),
    st.randoms(),
)
def test_features_depend_only_on_symbol_history(spark, close_series, block_rows, rng):
    """Features are independent of row order, other symbols, later bars and the block size of hot series."""
    bars_by_symbol = {
        symbol: make_bars(symbol, closes) for symbol, closes in zip("ABC", close_series)
    }
    expected = [
        (symbol, index + 1, *features)
        for symbol, rows in bars_by_symbol.items()
        for index, _, features in brute_force.compute_feature_rows(
            [row[2:7] for row in rows]
        )
    ]
    shuffled_rows = [row for rows in bars_by_symbol.values() for row in rows]
    rng.shuffle(shuffled_rows)
    layout = SeriesLayout(hot=("A", "C"), block_rows=block_rows)
    features_df = layout.apply(
        spark.createDataFrame(to_arrow_table("price_bars", shuffled_rows)), feature_rows
    )
    assert_same_rows(features_df.select("symbol", "pos", *FEATURES), expected)


@few_large_examples
@given(
    st.lists(
        st.tuples(st.dates(), st.floats(), st.sampled_from(EDGE_CASE_NUMBERS)),
        min_size=60,
    )
)
def test_clean_bars_is_idempotent(spark, bar_values):
    rows = [
        ("A", str(date), "1", "2", repr(low), close, "1,000", day(0))
        for date, low, close in bar_values
    ]
    rows += [
        ("A", date, "1", "2", "3", "4", "5", day(0)) for date in EDGE_CASE_DATES * 2
    ]
    cleaned_df = SeriesLayout().apply(
        spark.createDataFrame(to_arrow_table("raw_bars", rows)), cleaning.clean_bars
    )
    string_df = cleaned_df.select(
        "symbol", *(F.col(name).cast("string") for name in ("ts", *OHLCV_COLUMNS))
    )
    recleaned_df = SeriesLayout().apply(
        string_df.withColumnRenamed("ts", "bar_date"), cleaning.clean_bars
    )
    assert_same_rows(recleaned_df, cleaned_df, rtol=0, atol=0)
