"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from collections import Counter
from itertools import combinations

import pytest

from barloom.llm import jaccard, queries
from barloom.llm.components import connected_components
from barloom.llm.frames import save
from barloom.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_numbered_documents,
    generate_text,
    add_constant_columns,
)
from tests.support import read_table_rows

COMPONENT_COLUMNS = "doc_id", "n_shingles", "component_id"


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def links(shingle_sets, percent):
    pairs = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return [
        (a, b)
        for a, b, overlap in pairs
        if overlap and 100 * overlap >= percent * len(shingle_sets[a] | shingle_sets[b])
    ]


def roots(nodes, edges):
    root = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if root[a] != root[b]]:
        for a, b in unmerged_edges:
            root[a] = root[b] = min(root[a], root[b])
    return root


def expected_components(texts, width, percent):
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts}
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root)
        for doc_id, root in roots(shingle_sets, links(shingle_sets, percent)).items()
    )


def generate_near_duplicates(seed):
    """Generate texts by chaining small edits over a small vocabulary, so many pairs fall near any threshold."""
    rng, texts = random.Random(seed), []
    for _ in range(250):
        is_edit = texts and rng.random() < 0.9
        words = (
            rng.choice(texts).split()
            if is_edit
            else rng.choices("abcdEF", k=rng.randint(1, 70))
        )
        start = rng.randint(0, len(words))
        words[start : start + rng.randint(0, 2)] = rng.choices(
            "abcdef", k=rng.randint(0, 2)
        )
        texts.append(" ".join(words))
    return texts


def test_sample_corpus_matches_brute_force(spark, tiny_dir):
    texts = [
        (row["doc_id"], row["text"]) for row in read_table_rows(tiny_dir, "documents")
    ]
    assert collect_row_counts(
        queries.near_duplicate_groups(spark, tiny_dir), *COMPONENT_COLUMNS
    ) == expected_components(texts, 3, 90)


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (2, 75)])
def test_no_false_negatives_near_threshold(spark, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_BLOCK", 3)
    monkeypatch.setattr(jaccard, "_PAIRS_PER_SALT", 2)
    texts = generate_near_duplicates(width)
    result = jaccard.group_near_duplicates(
        make_numbered_documents(spark, texts), Similarity(width, percent / 100)
    )
    assert collect_row_counts(result, *COMPONENT_COLUMNS) == expected_components(
        enumerate(texts), width, percent
    )


def test_finds_all_similar_pairs_of_distinct_texts_with_inclusive_threshold(spark):
    ten_words = " ".join("0123456789")
    texts = [
        ten_words,
        ten_words[:-4],
        ten_words[:-6],
        ten_words,
        None,
        *generate_near_duplicates(5),
    ]
    pairs, members = jaccard.find_similar_pairs(
        make_numbered_documents(spark, texts), Similarity(1, 0.8)
    )
    representative_ids = {
        doc_id: texts.index(text) if text else doc_id
        for doc_id, text in enumerate(texts)
    }
    expected = Counter(
        links(
            {
                doc_id: shingles(texts[doc_id], 1)
                for doc_id in set(representative_ids.values())
            },
            80,
        )
    )
    assert (
        collect_row_counts(pairs, "left_id", "right_id") == expected
        and (0, 1) in expected
        and (0, 2) not in expected
    )
    assert collect_row_counts(members, "doc_id", "representative_id") == Counter(
        representative_ids.items()
    )


def test_large_near_duplicate_group_needs_few_candidate_pairs(spark, monkeypatch):
    verify, pair_counts = jaccard._verify, []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    texts = [f"{generate_text(1, 100)} tail{n}" for n in range(400)] + [
        generate_text(2, 100)
    ] * 300
    result = jaccard.group_near_duplicates(make_numbered_documents(spark, texts))
    assert collect_row_counts(result, "component_id", "n_members") == {
        (0, 400): 400,
        (400, 300): 300,
    }
    assert sum(pair_counts) == 399


def test_suffix_filter_prunes_most_pairs_in_loosely_similar_group(spark, monkeypatch):
    verify = jaccard._verify
    pair_counts = []
    rng = random.Random(0)
    texts = []
    monkeypatch.setattr(
        jaccard,
        "_verify",
        lambda pairs, *args: pair_counts.append(pairs.count()) or verify(pairs, *args),
    )
    monkeypatch.setattr(jaccard, "_ENTRIES_PER_BLOCK", 20)
    for n in range(300):
        edit_positions = rng.sample(range(2, 148), 1 + n % 2)
        texts.append(
            " ".join(
                f"new{n}" if pos in edit_positions else word
                for pos, word in enumerate(generate_text(1, 150).split())
            )
        )
    result = jaccard.group_near_duplicates(
        make_numbered_documents(spark, texts), Similarity(3, 0.9)
    )
    assert collect_row_counts(result, *COMPONENT_COLUMNS) == expected_components(
        enumerate(texts), 3, 90
    )
    assert sum(pair_counts) < 5 * len(texts)


def test_deduplication_keeps_one_document_per_group(spark):
    texts = [
        generate_text(1, 100),
        f"{generate_text(1, 100)} more",
        generate_text(2, 100),
        generate_text(1, 100),
        "",
        "",
        None,
    ]
    deduplicated = jaccard.drop_near_duplicates(make_numbered_documents(spark, texts))
    assert sorted(row.doc_id for row in deduplicated.collect()) == [0, 2, 4, 5, 6]


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = [pair for path in (nodes[:40], nodes[40:]) for pair in zip(path, path[1:])]
    edges_df = save(
        spark.createDataFrame(
            [*edges, edges[0], edges[1][::-1], (99, 99)], "a bigint, b bigint"
        )
    )
    assert dict(connected_components(edges_df).collect()) == roots(nodes, edges)


def test_handles_edge_cases_and_column_name_collisions(odd_docs):
    docs = add_constant_columns(odd_docs, "component_id", "node", "digest", "size")
    expected = Counter(
        (doc_id, len(shingles(text, 5)), 5 if doc_id == 6 else doc_id)
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert (
        collect_row_counts(jaccard.group_near_duplicates(docs), *COMPONENT_COLUMNS)
        == expected
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_row_counts(deduplicated, "doc_id", "text") == Counter(
        {row[:2] for row in EDGE_CASE_ROWS if row[0] != 6}
    )
    assert not jaccard.group_near_duplicates(docs.limit(0)).collect()
