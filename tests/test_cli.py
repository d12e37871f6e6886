"""Tests for the CLI and the job documentation."""

import re
from pathlib import Path

from barloom.catalog import JOBS
from barloom.cli import build_parser, main


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_docs_have_section_for_every_job():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^### `(\w+)`$", guide, re.MULTILINE) == list(JOBS)


def test_runs_job_and_saves_result(spark, tiny_dir, out_dir):
    main(
        [
            "--save",
            out_dir,
            "feature_table",
            tiny_dir,
            "--target",
            "open",
            "--lags",
            "2",
        ]
    )
    saved_df = spark.read.parquet(out_dir)
    assert [name for name in saved_df.columns if "lag" in name] == [
        "open_lag_1",
        "open_lag_2",
    ] and saved_df.count()
