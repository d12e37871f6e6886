"""Tests comparing the word-piece counting automaton with a brute-force longest-prefix tokenizer."""

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barloom.llm import queries
from barloom.llm.word_pieces import PieceCounter, Vocabulary, count_word_pieces
from tests.llm.corpus import EDGE_CASE_ROWS, collect_row_counts, add_constant_columns
from tests.support import read_table_rows

COUNT_COLUMNS = "doc_id", "n_words", "n_tokens", "n_unknown"


def tokenize_greedy(word, initial_pieces, continuation_pieces):
    n_pieces, allowed_pieces = 0, initial_pieces
    while word:
        match_length = next(
            (
                n
                for n in range(min(len(word), 20), -1, -1)
                if word[:n] in allowed_pieces
            ),
            None,
        )
        if match_length is None:
            return 0
        word, n_pieces, allowed_pieces = (
            word[match_length:],
            n_pieces + 1,
            continuation_pieces,
        )
    return n_pieces


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir):
    return Vocabulary.load(f"{tokenizer_dir}/piece_bpe_32k.model")


def expected_token_counts(rows, vocabulary):
    initial_pieces = set(vocabulary.first)
    continuation_pieces = set(vocabulary.later)
    for doc_id, text in rows:
        counts = [
            tokenize_greedy(word, initial_pieces, continuation_pieces)
            for word in re.findall(r"[^\x20\x09-\x0D]+", text or "")
        ]
        yield doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.sets(st.text("abc", max_size=5), min_size=3),
    st.sets(st.text("abc", min_size=1, max_size=4), min_size=5),
    st.lists(st.text("abc", min_size=1, max_size=12), min_size=10),
)
def test_counts_match_greedy_tokenizer_for_any_vocabulary(
    initial_pieces, continuation_pieces, words
):
    for continuations in (continuation_pieces, continuation_pieces | set("abc")):
        counter = PieceCounter(Vocabulary(initial_pieces, continuations))
        assert list(map(counter.count, words)) == [
            tokenize_greedy(word, initial_pieces, continuations) for word in words
        ]


def test_loads_vocabulary_file_with_continuation_prefixes(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    counter = PieceCounter(Vocabulary.load(str(tmp_path / "vocab.txt")))
    assert list(map(counter.count, ["abcdz", "abcdx", "abcdy", "abcd", "b"])) == [
        4,
        1,
        3,
        0,
        0,
    ]


def test_counts_match_greedy_tokenizer_on_sample_corpus(spark, tiny_dir, vocabulary):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert collect_row_counts(
        queries.word_piece_counts(spark, tiny_dir), *COUNT_COLUMNS
    ) == Counter(expected_token_counts(rows, vocabulary))


def test_handles_edge_case_rows_and_column_name_collisions(odd_docs, vocabulary):
    result_df = count_word_pieces(
        add_constant_columns(odd_docs, "n_tokens"), vocabulary
    )
    assert collect_row_counts(result_df, *COUNT_COLUMNS) == Counter(
        expected_token_counts([row[:2] for row in EDGE_CASE_ROWS], vocabulary)
    )
    assert not count_word_pieces(odd_docs.limit(0), vocabulary).collect()
