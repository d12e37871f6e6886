"""The toxicity tagger. Its "insults" are nonsense words made up for the tests."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries
from barloom.llm.chain import forward_backward
from barloom.llm.toxic_labels import TrainingSettings, train_on_documents
from barloom.llm.toxicity import score_toxicity, train_tagger
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_row_counts,
    collect_by_id,
    make_numbered_documents,
    generate_text,
    add_constant_columns,
)
from tests.support import read_table_rows

INSULTS = ["zzyxq", "qwxjy", "vvqzja", "vvqzjo", "vvqzju"]
LABELS = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    vocabulary = generate_text(9, 300).split()
    toxic_flags = [n % 5 == 0 for n in range(500)]
    word_lists = [
        rng.choices(vocabulary, k=rng.randint(5, 150))
        + rng.choices(INSULTS, k=3 * flag)
        for flag in toxic_flags
    ]
    docs_df = make_numbered_documents(
        spark,
        [*(" ".join(rng.sample(words, len(words))) for words in word_lists), None],
    )
    labels = [
        *enumerate(map(int, toxic_flags)),
        (0, 0),
        (1, None),
        (None, 1),
        (500, 1),
        (999, 1),
    ]
    return train_on_documents(
        docs_df,
        spark.createDataFrame(labels, LABELS),
        TrainingSettings(max_documents=200),
    )


@pytest.mark.parametrize(
    ("length", "coupling"), [(1, 2.0), (4, 0.1), (9, 30.0), (11, 1.0)]
)
def test_forward_backward_matches_brute_force_enumeration(length, coupling):
    potentials = np.exp(np.random.default_rng(length).normal(0, 2, length)) * (
        np.arange(length) != 5
    )
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    adjacent_pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]).sum(axis=1)
    weights = (potentials**tag_sequences).prod(axis=1) * coupling**adjacent_pair_counts
    posterior = forward_backward(potentials, coupling)
    np.testing.assert_allclose(
        posterior.marginals, weights @ tag_sequences / weights.sum()
    )
    assert posterior.n_neighbours.sum() == pytest.approx(
        weights @ adjacent_pair_counts / weights.sum()
    )
    assert posterior.log_weights.sum() == pytest.approx(np.log(weights.sum()))


def test_ambiguous_token_is_tagged_from_context(spark):
    rows = [
        *[(["a", "zzyxq", "head", "b"], [0, 1, 1, 0], 1.0)] * 30,
        *[(["a", "head", "b"], [0, 0, None], 1.0)] * 60,
        (["a", None], [0, 0], 1.0),
        (["a"], [1, 1], 1.0),
    ]
    tagger = train_tagger(
        spark.createDataFrame(
            rows, "tokens array<string>, tags array<int>, weight double"
        )
    )
    texts = ["a head b", "a Zzyxq-head b"]
    results = collect_by_id(
        score_toxicity(make_numbered_documents(spark, texts), tagger)
    )
    assert [
        [text[span.start : span.end] for span in results[n].spans]
        for n, text in enumerate(texts)
    ] == [
        [],
        ["Zzyxq-head"],
    ]


def test_detects_spans_and_unseen_word_form_at_end_of_long_text(spark, model):
    a, b = generate_text(9, 2).split()
    text = f"🙂 {LONG_TEXT} {a} ZZYXQ, {b} {a} (qwxjy) {b} {a} vvqzjess!"
    (row,) = score_toxicity(make_numbered_documents(spark, [text]), model).collect()
    assert [text[span.start : span.end] for span in row.spans] == [
        "ZZYXQ",
        "qwxjy",
        "vvqzjess",
    ] and row.score > 0.9


def test_handles_edge_case_rows_and_column_name_collisions(spark, odd_docs, model):
    untrained_model = train_on_documents(odd_docs, spark.createDataFrame([], LABELS))
    for tagger in (model, untrained_model):
        row_counts = collect_row_counts(
            score_toxicity(add_constant_columns(odd_docs, "score", "toxic"), tagger),
            "doc_id",
            "score",
            "spans",
        )
        assert row_counts.total() == len(EDGE_CASE_ROWS)
        assert all(
            score == 0 if doc_id in (1, 2, 3) else 0 <= score < 0.3 and not spans
            for doc_id, score, spans in row_counts
        )
    assert not score_toxicity(odd_docs.limit(0), model).collect()


def test_held_out_accuracy_without_label_leakage(spark, sample_dir, tmp_path):
    results = collect_by_id(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in results.items()
    )
    held_out_labels = [
        row
        for row in read_table_rows(sample_dir, "labels")
        if results[row["doc_id"]].held_out
    ]
    clean_predictions, toxic_predictions = (
        [
            results[row["doc_id"]].predicted
            for row in held_out_labels
            if row["toxic"] == flag
        ]
        for flag in (0, 1)
    )
    assert np.mean(toxic_predictions) >= 0.7 and np.mean(clean_predictions) <= 0.02

    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label = F.when(
        F.col("doc_id").isin([row["doc_id"] for row in held_out_labels]),
        1 - F.col("toxic"),
    )
    flipped_labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "toxic", F.coalesce(flipped_label, "toxic")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    rerun_results = collect_by_id(queries.toxicity_scores(spark, str(tmp_path)))
    assert [rerun_results[doc_id].score for doc_id in results] == pytest.approx(
        [row.score for row in results.values()]
    )
