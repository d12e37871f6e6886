"""Tests for feature values against hand-computed examples, and for incremental feature updates."""

from itertools import accumulate, cycle, islice

import pytest
from pyspark.sql import functions as F

from barloom.operators.feature_store import FeatureStore
from barloom.plans import audits, datasets, features
from barloom.sources.tables import read_table
from tests.support import (
    to_arrow_table,
    assert_same_rows,
    make_bars,
    query_duckdb,
    day,
    settings,
    read_table_rows,
    write_tables,
)

RAMP = [100.0 + i for i in range(1, 26)]
CLOSES = {
    "ramp": RAMP,
    "fall": [200 - close for close in RAMP],
    "flat": [50.0] * 25,
    "zigzag": list(accumulate(islice(cycle([2, -1]), 24), initial=100.0)),
    "hole": [None if close == 103 else close for close in RAMP],
    "zero": [0.0 if close == 115 else close for close in RAMP],
}


@pytest.fixture(scope="module")
def worked_dir(spark, tmp_path_factory) -> str:
    bars = [
        bar for symbol, closes in CLOSES.items() for bar in make_bars(symbol, closes)
    ]
    return write_tables(tmp_path_factory.mktemp("worked"), price_bars=bars)


def test_features_match_hand_computed_values(spark, worked_dir):
    features_pdf = features.feature_table(spark, worked_dir).toPandas()
    assert features_pdf.groupby("symbol").size().to_dict() == dict.fromkeys(
        CLOSES, 6
    ) | {"hole": 3, "zero": 5}
    pos_20_pdf = features_pdf[features_pdf.pos == 20].set_index("symbol")[
        ["ma5", "ma20", "rsi", "volatility", "momentum"]
    ]
    assert {symbol: tuple(row) for symbol, row in pos_20_pdf.iterrows()} == {
        "ramp": pytest.approx((118, 110.5, 100, 3.02765, 0.043478), abs=1e-6),
        "fall": pytest.approx((82, 89.5, 0, 3.02765, -0.058824), abs=1e-6),
        "flat": (50, 50, 0, 0, 0),
        "zigzag": pytest.approx(
            (109.4, 105.5, 66.666667, 1.825742, 0.037383), abs=1e-6
        ),
    }


def test_rsi_treats_first_row_as_zero_change(spark, worked_dir):
    zigzag_df = features.relative_strength_index(spark, worked_dir).where(
        "symbol = 'zigzag' and pos between 13 and 15"
    )
    assert [row.rsi for row in zigzag_df.orderBy("pos").collect()] == pytest.approx(
        [None, 70, 200 / 3]
    )


def test_volatility_is_exactly_zero_for_constant_window_after_extreme_values(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, price_bars=make_bars("A", [1e9, 0.3, 7e8] + [12.34] * 10)
    )
    assert (
        features.rolling_volatility(spark, data_dir)
        .where("pos = 13")
        .first()
        .volatility
        == 0
    )


def test_target_and_lags_are_configurable(spark, odd_dir, request):
    baseline_df = features.feature_table(spark, odd_dir, target="open", lags=30)
    first_row = baseline_df.where("symbol = 'RISE'").orderBy("pos").first()
    assert (first_row.pos, first_row.open_lag_30, first_row.open_lag_1) == (
        31,
        10.0,
        10.0 + 29 % 7,
    )
    request.getfixturevalue("hot_series")
    assert_same_rows(
        features.feature_table(spark, odd_dir, target="open", lags=30),
        baseline_df,
        rtol=0,
        atol=0,
    )
    with pytest.raises(ValueError, match="target must be one of"):
        features.feature_table(spark, odd_dir, target="symbol")


def test_readiness_counts_for_clean_series(spark, odd_dir):
    counts = {
        row.symbol: tuple(row)[5:]
        for row in audits.series_readiness(spark, odd_dir).collect()
    }
    assert counts["N100"] == (81, 64, 17, 59, 12, 76, True)
    assert (counts["N45"][-1], counts["N44"][-1], counts["N20"][:3]) == (
        True,
        False,
        (1, 0, 1),
    )


def test_fitted_scalers_can_be_loaded_for_scaling(spark, odd_dir, out_dir):
    datasets.fit_scalers(spark, odd_dir, out_dir)
    scaled_pdf = (
        datasets.scale_features(spark, odd_dir, model_dir=out_dir)
        .toPandas()
        .set_index("symbol")
    )
    scaled_pdf = scaled_pdf.drop(columns=["pos", "ts", "close_restored"])
    assert (scaled_pdf.loc["N100"].min() == 0).all() and (
        scaled_pdf.loc["N100"].max() == 1
    ).all()
    assert (scaled_pdf.loc["FLAT"] == 0).all(axis=None)


def test_incremental_updates_match_full_rebuild_and_are_idempotent(
    spark, odd_dir, tmp_path, out_dir
):
    initial_bars = [
        tuple(bar.values())
        for bar in read_table_rows(odd_dir, "price_bars")
        if bar["loaded_at"] < day(60)
    ]
    store = FeatureStore(spark, f"{out_dir}/features")
    for data_dir in (
        write_tables(tmp_path / "earlier", price_bars=initial_bars),
        odd_dir,
    ):
        affected_df = features.update_features(spark, data_dir, out_dir)
        assert_same_rows(store.features(), query_duckdb(data_dir, "feature_table"))

    version = store.table.latest_version()
    assert_same_rows(features.update_features(spark, odd_dir, out_dir), affected_df)
    assert store.table.latest_version() == version


def test_handles_batches_with_same_load_time_and_late_arriving_data(
    spark, tmp_path, out_dir
):
    def with_loaded_at(day_offset, bars):
        return [(*bar[:-1], day(day_offset)) for bar in bars]

    bars = make_bars("A", [5.0 + i % 7 for i in range(60)])
    batches = [
        bars[:30] + with_loaded_at(70, bars[31:45]),
        with_loaded_at(70, bars[44:]),
        with_loaded_at(50, bars[30:31]),
    ]
    for i, cumulative_bars in enumerate(accumulate(batches)):
        data_dir = write_tables(tmp_path / str(i), price_bars=cumulative_bars)
        assert_same_rows(
            features.update_features(spark, data_dir, out_dir),
            query_duckdb(data_dir, "update_features"),
        )
    store = FeatureStore(spark, f"{out_dir}/features")
    assert_same_rows(store.features(), query_duckdb(data_dir, "feature_table"))

    missing_df = store.missing(
        read_table(spark, data_dir, "price_bars"),
        F.lit("2030-03-01").cast("timestamp_ntz"),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        plan_lines = (
            missing_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
    (scan,) = [line for line in plan_lines if "price_bars" in line]
    assert "GreaterThanOrEqual(loaded_at,2030-03-01" in scan


def test_in_order_loads_do_not_read_history(spark, tmp_path, out_dir, monkeypatch):
    store = FeatureStore(spark, out_dir)
    bars = make_bars("A", [5.0 + i % 7 for i in range(100)])
    slightly_late_bars = bars[90:91] + make_bars("NEW", [2.0] * 9, 10)
    batches = [
        bars[:90],
        bars[91:95] + make_bars("NEW", [1.0] * 15),
        slightly_late_bars + bars[95:],
    ]
    monkeypatch.setattr(store.table, "history", lambda: pytest.fail("read the history"))
    for batch in batches:
        store.apply(spark.createDataFrame(to_arrow_table("price_bars", batch)))
    assert_same_rows(
        store.features(),
        query_duckdb(
            write_tables(tmp_path, price_bars=sum(batches, [])), "feature_table"
        ),
    )


def test_load_rewrites_series_only_from_earliest_new_bar(spark, out_dir):
    def apply_batch(closes, first_day, version):
        bars_df = spark.createDataFrame(
            to_arrow_table("price_bars", make_bars("A", closes, first_day))
        )
        return sorted(row.pos for row in store.apply(bars_df, version).collect())

    store = FeatureStore(spark, out_dir)
    apply_batch([5.0] * 50, first_day=0, version=1)
    assert apply_batch([6.0], first_day=50, version=2) == [51]
    assert apply_batch([None], first_day=46, version=3) == [47, 48, 49, 50, 51, 52]
    assert sorted(row.pos for row in store.features().collect()) == list(range(20, 48))
