"""Tests that approximate jobs match the exact results within their error bounds."""

import numpy as np
import pytest
from barloom.plans import audits, bars, evaluation
from tests.support import query_duckdb


def assert_quantiles(
    row, values, probabilities: dict[str, float], rank_error: float
) -> None:
    values, rank_tolerance = np.sort(values), rank_error * len(values) + 1
    assert row.n_rows == len(values)
    for name, probability in probabilities.items():
        min_rank = np.searchsorted(values, row[name] - 1e-9) + 1
        max_rank = np.searchsorted(values, row[name] + 1e-9, "right")
        assert (
            min_rank <= max_rank
            and min_rank - rank_tolerance
            <= probability * len(values)
            <= max_rank + rank_tolerance
        ), name


def test_error_quantiles(spark, data_dir):
    exact_df = query_duckdb(data_dir, "measurable_predictions").to_pandas()
    groups = (
        (exact_df.actual - exact_df.predicted)
        .abs()
        .groupby([exact_df.model_type, exact_df.ts.dt.year])
    )
    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        errors = groups.get_group((row.model_type, row.bar_year))
        assert row.max_error == errors.max()
        assert_quantiles(row, errors, {"p50": 0.5, "p90": 0.9, "p99": 0.99}, 0.001)


def test_feature_quantiles(spark, data_dir):
    groups = (
        query_duckdb(data_dir, "feature_values")
        .to_pandas()
        .groupby(["column_name", "split"])
        .amount
    )
    rows = audits.approx_feature_quantiles(spark, data_dir).collect()
    assert len(rows) == 28
    for row in rows:
        values = groups.get_group((row.feature, row.split))
        assert (row.min_value, row.max_value) == pytest.approx(
            (values.min(), values.max())
        )
        assert_quantiles(
            row,
            values,
            {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99},
            0.002,
        )


def test_time_cutoff(spark, data_dir):
    exact_df = query_duckdb(data_dir, "feature_table").to_pandas()
    rows = audits.approx_time_cutoff(spark, data_dir).collect()
    (cutoff,) = {row.cutoff_ts for row in rows}
    assert (
        (exact_df.ts == cutoff).any()
        and (exact_df.ts <= cutoff).mean() >= 0.795
        and (exact_df.ts < cutoff).mean() <= 0.805
    )
    assert {row.symbol: tuple(row)[2:] for row in rows} == {
        symbol: (len(ts), sum(ts <= cutoff), sum(ts > cutoff))
        for symbol, ts in exact_df.groupby("symbol").ts
    }
