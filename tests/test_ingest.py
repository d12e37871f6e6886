"""Tests for ingest job output and rerun behavior."""

import pytest

from barloom.plans import bars
from tests.odd_tables import make_quote_payload
from tests.support import day, read_output_rows, write_tables

HEADER = "Date,open,high,low,close,volume"


def write_quote_payloads(base_dir, fetch_day, **bodies):
    rows = [
        (fetch_id, symbol, day(fetch_day), "compact", body)
        for fetch_id, (symbol, body) in enumerate(bodies.items(), start=10 * fetch_day)
    ]
    return write_tables(base_dir / str(fetch_day), quote_payloads=rows)


def make_payload_with_close(close, *dates):
    return make_quote_payload(
        {date: ["1.0000", "2", "1", close, "1,000"] for date in dates}
    )


def test_quarantine_bad_bars_is_idempotent(spark, odd_dir, out_dir):
    counts = [
        bars.quarantine_bad_bars(spark, odd_dir, out_dir).count() for _ in range(2)
    ]
    assert (
        counts == [len(read_output_rows(spark, f"{out_dir}/quarantine", "symbol"))] * 2
    )
