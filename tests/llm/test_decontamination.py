"""Tests for benchmark contamination detection."""

import random
from collections import Counter

import duckdb

from barloom.llm import queries, sql
from barloom.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    collect_by_id,
    make_numbered_documents,
    add_constant_columns,
)
from tests.support import assert_same_rows, get_executed_plan


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id bigint, text string").coalesce(1)


def test_sample_corpus_matches_reference_sql_without_shuffle(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(sql.BENCHMARK_CONTAMINATION).to_arrow_table()
    result = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(result, expected)
    assert any(expected["contaminated"].to_pylist())
    plan = get_executed_plan(result)
    assert "Exchange" not in plan and plan.count("of_texts(") == 1


def test_hit_offsets_refer_to_original_text(spark):
    # A synthetic benchmark question and its answer.
    benchmark = spark.createDataFrame(
        [(7, "What is the é of two?", "Forty-two")], "item_id int, q string, a string"
    )
    text = (
        "🙂 Ünrelated.  WHAT is\n\nthe é,  of -- TWO? It's forty two; not forty twos."
    )
    (row,) = find_contamination(
        make_numbered_documents(spark, [text]), benchmark, fields=["q", "a"]
    ).collect()
    assert [text[hit.start : hit.end] for hit in row.hits] == [
        "WHAT is\n\nthe é,  of -- TWO",
        "forty two",
    ]
    assert (row.n_hit, row.item_ids) == (8, ["7"])


def test_finds_overlapping_ngrams_with_one_or_multiple_automata(spark):
    rng = random.Random(0)
    benchmark = [
        (n % 11, " ".join(rng.choices("abc", k=rng.randint(3, 9)))) for n in range(12)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randint(0, 60))) for _ in range(60)]

    def build_expected_row(text):
        words = text.split()
        matches = [
            (str(item_id), range(start, start + ngram_size))
            for item_id, item_text in benchmark
            for ngram_size in [min(4, len(item_text.split()))]
            for start in range(len(words) - ngram_size + 1)
            if " ".join(words[start : start + ngram_size]) in item_text
        ]
        return (
            text,
            len({pos for _, span in matches for pos in span}),
            tuple(sorted({item_id for item_id, _ in matches})),
        )

    for max_bytes in (1 << 20, 60):
        result = find_contamination(
            make_numbered_documents(spark, texts),
            items(spark, benchmark),
            4,
            max_automaton_bytes=max_bytes,
        )
        assert collect_row_counts(result, "text", "n_hit", "item_ids") == Counter(
            map(build_expected_row, texts)
        )


def test_handles_edge_cases_and_column_name_collisions(spark, odd_docs):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    benchmark = items(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "?!"),
            (None, "WORD"),
            (10, suffix),
            (10, suffix),
            (9, suffix),
        ],
    )
    docs = add_constant_columns(odd_docs, "hits", "contaminated", "item_id")
    expected_hits = {4: (1, ("",)), 7: (12, ("10", "9"))}
    expected = Counter(
        (doc_id, *expected_hits.get(doc_id, (0, ()))) for doc_id, _, _ in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(
            find_contamination(docs, benchmark), "doc_id", "n_hit", "item_ids"
        )
        == expected
    )
    clean_rows = collect_row_counts(
        drop_contaminated(docs, benchmark), "doc_id", "contaminated"
    )
    assert clean_rows == Counter(
        (doc_id, "mine")
        for doc_id, _, _ in EDGE_CASE_ROWS
        if doc_id not in expected_hits
    )
    unflagged_rows = collect_by_id(find_contamination(docs, benchmark.limit(0)))
    assert unflagged_rows[7].n_words == 60_000 and not any(
        row.contaminated for row in unflagged_rows.values()
    )
    assert not find_contamination(docs.limit(0), benchmark).collect()
