"""Tests for the quality rules, using a pure-Python implementation as the reference."""

import re
from collections import Counter, defaultdict

import pytest

from barloom.llm import queries
from barloom.llm.quality import QualityThresholds, apply_quality_rules
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    collect_by_id,
    make_documents,
    generate_text,
    add_constant_columns,
)
from tests.support import get_executed_plan, read_table_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalise_line(line):
    return re.sub("[0-9]+", "0", " ".join(words_of(line)).lower())


def expected_quality_rows(rows, thresholds=QualityThresholds()):
    """Yield the document ID, quality metrics, pass/fail flags and cleaned text for each row."""
    texts_by_host = defaultdict(set)
    texts_by_host_line = defaultdict(set)
    for _, text, host in rows:
        for line in filter(words_of, (text or "").split("\n")):
            texts_by_host[host].add(text)
            texts_by_host_line[host, normalise_line(line)].add(text)
    for doc_id, text, host in rows:
        words, lines = words_of(text), (text or "").split("\n")
        trigrams = list(zip(words, words[1:], words[2:]))
        counts, nonblank_lines = Counter(trigrams), list(filter(words_of, lines))
        repeated = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
        limit = max(
            thresholds.max_line_documents,
            thresholds.max_line_share * len(texts_by_host[host]),
        )
        limit = min(limit, thresholds.max_line_documents_on_any_host)
        cleaned_text = text and "\n".join(
            line
            for line in lines
            if len(texts_by_host_line[host, normalise_line(line)]) <= limit
        )
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        n_symbols = sum(map((text or "").count, "#*$%&|<>"))
        metrics = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(nonblank_lines) - len(set(nonblank_lines)),
            len(repeated),
        )
        yield doc_id, *metrics, failed, not failed and 2 * len(
            words_of(cleaned_text)
        ) >= len(words), cleaned_text


def test_sample_corpus_matches_reference_without_python_udfs(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(sample_dir, "documents")
    ]
    result = queries.quality_verdicts(spark, sample_dir)
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS) == Counter(
        row[:-1] for row in expected_quality_rows(rows)
    )
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(result))


def test_handles_edge_cases_and_column_name_collisions(odd_docs):
    result = apply_quality_rules(add_constant_columns(odd_docs, "n_words", "KEPT"))
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS, "text") == Counter(
        expected_quality_rows(EDGE_CASE_ROWS)
    )
    assert not apply_quality_rules(odd_docs.limit(0)).collect()


def test_line_frequency_counts_distinct_texts_per_host(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 60)}\n  HOME |\tPage {n}\n\n{generate_text(-n - 1, 5)}",
            "busy",
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, f"{generate_text(200 + n, 60)}\nhome | page 1", "at the limit")
        for n in range(5)
    ]
    rows += [(300 + n, generate_text(300, 60), "copies") for n in range(120)]
    rows += [
        (500 + n, f"{generate_text(500, 60)}\n{generate_text(501 + n, 59 + n)}", None)
        for n in range(6)
    ]
    rows += [(600, "a b c a b c d\nx\nx\n \n ", "short")]
    result = apply_quality_rules(make_documents(spark, rows))
    assert collect_row_counts(result, "doc_id", *METRIC_COLUMNS, "text") == Counter(
        expected_quality_rows(rows)
    )
    actual = collect_by_id(result)
    assert [actual[doc_id].n_removed_lines for doc_id in (0, 200, 300, 500)] == [
        1,
        0,
        0,
        5,
    ]
    assert [
        (actual[doc_id].depleted, actual[doc_id].kept) for doc_id in (500, 501)
    ] == [(True, False), (False, True)]
    assert (actual[600].n_repeat_words, actual[600].n_dup_lines) == (6, 1)
    lenient_result = apply_quality_rules(
        make_documents(spark, rows), QualityThresholds(max_line_share=1.0)
    )
    assert lenient_result.where("n_removed_lines > 0").isEmpty()


@pytest.mark.parametrize("n_documents, limit", [(3_000, 6), (120_000, 200)])
def test_line_frequency_threshold_scales_with_host_size_up_to_cap(
    spark, n_documents, limit
):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    shared_lines = [generate_text(1, 60, per_line=60)] * limit + [
        generate_text(2, 60, per_line=60)
    ] * (limit + 1)
    lines = shared_lines + [""] * (n_documents - len(shared_lines))
    rows = [
        (doc_id, f"{str(doc_id).translate(digits_to_letters)}\n{line}", "large")
        for doc_id, line in enumerate(lines)
    ]
    result = apply_quality_rules(make_documents(spark, rows)).where(
        "kept OR n_removed_lines > 0"
    )
    expected = [
        (doc_id, 0, False, True) if doc_id < limit else (doc_id, 1, True, False)
        for doc_id in range(len(shared_lines))
    ]
    assert collect_row_counts(
        result, "doc_id", "n_removed_lines", "depleted", "kept"
    ) == Counter(expected)
