"""Tests for byte-level BPE, using tiktoken as the reference."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from barloom.llm import byte_bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_numbered_documents,
    add_constant_columns,
)
from tests.support import get_executed_plan, settings, read_table_rows


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return queries.load_multilingual_vocabulary(tokenizer_dir)


@pytest.fixture(scope="module")
def ids_of(ranks):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=byte_bpe.SPLIT_PATTERN,
        mergeable_ranks=ranks.ids,
        special_tokens={},
    )
    return lambda text: tuple(encoding.encode_ordinary(text or ""))


def test_sample_corpus_round_trips_without_shuffle(spark, sample_dir, ids_of):
    def build_expected_row(row):
        ids = np.array(ids_of(row["text"]), "<u4")
        return (
            row["doc_id"],
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(row["text"].encode()).hexdigest(),
        )

    result = queries.byte_bpe_round_trip(spark, sample_dir)
    assert collect_row_counts(result, *result.columns) == Counter(
        map(build_expected_row, read_table_rows(sample_dir, "documents"))
    )
    assert "Exchange" not in get_executed_plan(result)


def test_handles_edge_cases_and_column_name_collisions(odd_docs, ranks, ids_of):
    encoded = byte_bpe.encode(
        add_constant_columns(odd_docs, "ids", "slots", "new"), ranks
    )
    result = encoded.withColumn("decoded", ranks.decode(F.col("ids")))
    expected = Counter(
        (doc_id, ids_of(text), (text or "").encode())
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert collect_row_counts(result, "doc_id", "ids", "decoded") == expected
    assert not byte_bpe.encode(odd_docs.limit(0), ranks).collect()


@pytest.mark.parametrize("lexicon_size", [30, 100_000])
def test_random_text_matches_tiktoken_regardless_of_cache_size(
    spark, ranks, ids_of, lexicon_size
):
    rng = random.Random(0)
    fragments = [
        *"   \n\t\r\u00a0\u2003\u3000\x85\x1c'aaé1.=日«—🙂",
        "'s",
        "'ll",
        " the",
        "ing",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 5, 40]))) for _ in range(600)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_row_counts(
            byte_bpe.encode(
                make_numbered_documents(spark, texts).coalesce(2), ranks, lexicon_size
            ),
            "doc_id",
            "ids",
        )
    assert actual == Counter(enumerate(map(ids_of, texts)))


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        ([ranks.ids[b"a"]],),
        ([],),
        (None,),
        ([0, None],),
        ([-1],),
        ([ranks.size],),
    ]
    decoded = (
        spark.createDataFrame(rows, "ids array<int>")
        .coalesce(1)
        .select(ranks.decode(F.col("ids")))
    )
    assert [row[0] for row in decoded.collect()] == [b"a", b"", None, None, None, None]


def test_rejects_vocabulary_with_missing_bytes_or_unreachable_tokens(spark):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    with pytest.raises(ValueError, match="256"):
        byte_bpe.Ranks({b"a": 0})
    with pytest.raises(ValueError, match="abc"):
        byte_bpe.Ranks(single_bytes | {b"abc": 256}).encode_word(F.lit("abc"))
