"""Tests for appending to the training runs table and the model registry."""

from barloom.plans import tracking
from barloom.sources.tables import read_table
from tests.support import assert_same_rows


def test_register_winners_is_idempotent(spark, odd_dir, out_dir):
    first_run_df, second_run_df = (
        tracking.register_winners(spark, odd_dir, out_dir) for _ in range(2)
    )
    assert (
        first_run_df.filter("is_new").count()
        and second_run_df.filter("is_new").isEmpty()
    )
    assert_same_rows(second_run_df.drop("is_new"), first_run_df.drop("is_new"))
    assert (
        read_table(spark, out_dir, "model_registry")
        .filter("registered_at is null")
        .isEmpty()
    )
