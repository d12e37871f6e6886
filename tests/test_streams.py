"""Tests that streaming output matches the batch result across micro-batches, a restart and a replayed batch."""

import time
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barloom.catalog import JOBS
from barloom.sources.versioned import Table
from barloom.streaming import requests
from barloom.streaming.runner import TriggerSettings
from tests import brute_force
from tests.support import to_arrow_table, assert_same_rows, make_bars, query_duckdb

ONE_FILE_AT_A_TIME = TriggerSettings(files_per_batch=1)

# Maps each stream to its input table and the last table it writes in a micro-batch.
STREAMS = {
    "stream_refresh_bars": ("quote_payloads", "bars"),
    "stream_clean_bars": ("raw_bars", "clean_bars"),
    "stream_features": ("price_bars", "features"),
    "stream_latest_predictions": ("price_bars", "latest_predictions"),
    "stream_prediction_errors": ("past_predictions", "monthly_errors"),
    "stream_best_models": ("training_runs", "reigning_models"),
    "stream_score_requests": ("predict_requests", "responses"),
    "stream_request_health": ("predict_requests", "hourly_counts"),
}


def hourly_counts(data_dir: str) -> list[tuple]:
    by_hour = defaultdict(Counter)
    for request in brute_force.answered_requests(data_dir):
        n_bars = len(request["bars"]) if request["status"] == 200 else 0
        hour = request["received_at"].replace(minute=0, second=0, microsecond=0)
        by_hour[hour].update({"all": 1, request["status"]: 1, "bars": n_bars})
    return [
        (hour, *(counts[key] for key in ("all", 200, 400, 500, 503, "bars")))
        for hour, counts in by_hour.items()
    ]


def compute_batch_result(name: str, data_dir: str):
    reference_fns = {
        "stream_score_requests": brute_force.request_summaries,
        "stream_request_health": hourly_counts,
    }
    return (
        reference_fns[name](data_dir)
        if name in reference_fns
        else query_duckdb(data_dir, name)
    )


class LandingZone:
    """A streaming source directory that receives a table's files one at a time."""

    def __init__(self, base_dir: Path, table: str, models_dir: str) -> None:
        self.data_dir = str(base_dir)
        self.files = base_dir / f"{table}.parquet"
        self.files.mkdir(parents=True)
        pq.write_table(
            pq.read_table(f"{models_dir}/linear_models.parquet"),
            base_dir / "linear_models.parquet",
        )

    def land(self, arrow_table) -> None:
        """Write to a hidden file and rename it atomically, so a running stream never reads a partial file."""
        file_name = f"{len(list(self.files.iterdir()))}.parquet"
        staging_path = self.files / "_landing"
        pq.write_table(arrow_table, staging_path)
        staging_path.rename(self.files / file_name)


@pytest.mark.parametrize("name", ["stream_score_requests", "stream_request_health"])
def test_request_streams_match_batch_result_on_sample_data(spark, sample_dir, name):
    assert_same_rows(
        JOBS[name](spark, sample_dir), compute_batch_result(name, sample_dir)
    )


def test_long_running_stream_scans_few_commits_and_deduplicates_requests(
    spark, odd_dir, tmp_path, out_dir, monkeypatch
):
    n_batches = 30
    requests_table = pq.read_table(f"{odd_dir}/predict_requests.parquet")
    landing = LandingZone(tmp_path / "in", "predict_requests", odd_dir)
    for batch_id in range(n_batches):
        # Each batch also includes a duplicate of a request from before the last compaction.
        landing.land(
            requests_table.take(
                [
                    *range(batch_id, len(requests_table), n_batches),
                    max(batch_id - 12, 0),
                ]
            )
        )
    original_scan, commit_counts = Table._scan, []

    def count_and_scan(table, commits):
        commit_counts.append(len(commits))
        return original_scan(table, commits)

    monkeypatch.setattr(Table, "_scan", count_and_scan)
    responses_df = requests.stream_score_requests(
        spark, landing.data_dir, out_dir, pace=ONE_FILE_AT_A_TIME
    )
    assert Table(spark, f"{out_dir}/responses").latest_version() == n_batches - 1
    assert max(commit_counts) <= 12
    assert_same_rows(responses_df, brute_force.request_summaries(odd_dir))


def test_late_request_id_does_not_widen_id_range_filter(spark):
    batch_df = spark.createDataFrame([(5,), (9_998,), (9_999,)], "request_id bigint")
    assert (
        spark.range(10_000)
        .toDF("request_id")
        .filter(requests._build_id_range_filter(batch_df))
        .count()
        == 3
    )


def test_latest_predictions_backfill_when_late_bar_invalidates_recent_rows(
    spark, odd_dir, tmp_path, out_dir
):
    def ingest_and_get_actuals(closes, first_day):
        landing.land(to_arrow_table("price_bars", make_bars("N100", closes, first_day)))
        latest_df = JOBS["stream_latest_predictions"](spark, landing.data_dir, out_dir)
        return [row.actual for row in latest_df.orderBy("recency").collect()]

    landing = LandingZone(tmp_path / "in", "price_bars", odd_dir)
    assert ingest_and_get_actuals([float(close) for close in range(1, 51)], 1) == list(
        range(50, 40, -1)
    )
    assert ingest_and_get_actuals([51.0], 51) == list(range(51, 41, -1))
    assert ingest_and_get_actuals([None], 45) == list(range(45, 35, -1))


def test_stream_with_trigger_interval_runs_until_stopped(
    spark, odd_dir, tmp_path, out_dir
):
    landing = LandingZone(tmp_path / "in", "price_bars", odd_dir)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            JOBS["stream_features"],
            spark,
            landing.data_dir,
            out_dir,
            TriggerSettings(interval="1 second"),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for first_day in (0, 15):
                landing.land(
                    to_arrow_table("price_bars", make_bars("A", [5.0] * 15, first_day))
                )
                # The first call may return after a trigger that listed the directory just before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
    assert future.result().count() == 30 - 19
