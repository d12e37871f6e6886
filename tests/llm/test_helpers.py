"""Tests for the helpers shared by the text operators."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from barloom.llm import words
from barloom.llm.frames import bounded_sample, lookup, save
from barloom.llm.optimize import minimize
from tests.support import settings


def test_lookup_avoids_partition_skew_on_hot_key(spark):
    skewed_df = spark.range(0, 9_000, 1, 8).select(
        F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0).alias("key")
    )
    counts = save(skewed_df.groupBy("key").count().filter("key != 1"))
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, shuffle_join_conf):
        joined = lookup(skewed_df, F.col("key"), counts, "found", weight="count")
        actual = joined.groupBy(F.col("found.count").alias("n")).count()
        assert dict(actual.collect()) == {3_000: 3_000, 1: 5_999, None: 1}
        assert (
            max(
                n_rows
                for _, n_rows in joined.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 1_000
        )


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5_000, 1, n_partitions), 100).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(100), 100).count() == 100


def test_word_cache_computes_each_word_once_until_full():
    calls = []
    cache = words.WordCache(
        lambda misses: calls.append(misses) or list(map(len, misses)),
        pa.int32(),
        capacity=2,
    )
    batches = [["a", "bb", "a"], ["bb", "ccc"], [], ["a"]]
    assert [cache(pa.array(batch, pa.string())).to_pylist() for batch in batches] == [
        [1, 2, 1],
        [2, 3],
        [],
        [1],
    ]
    assert calls == [["a", "bb"], ["ccc"], [], ["a"]]


def test_slices_preserve_text_boundaries():
    texts = pa.array(["x" * words.SLICE_SIZE, None, " Ab,c ", ""])
    _, (row_slice, remaining_texts) = words.iter_text_slices(texts)
    actual = words.extract_normalized_words(remaining_texts)
    assert (row_slice, actual.values.to_pylist(), actual.offsets.tolist()) == (
        slice(1, 4),
        ["ab", "c"],
        [0, 0, 2, 2],
    )


def test_minimize_converges_on_ill_conditioned_quadratic():
    curvature = np.array([1.0, 30.0, 1_000.0])
    solution = minimize(
        lambda x: (1 + curvature @ (x - 2) ** 2, 2 * curvature * (x - 2)),
        np.zeros(3),
        60,
        1e-14,
    )
    np.testing.assert_allclose(solution, 2, atol=1e-4)
