"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally or that need quoting. Any of them may appear in the input.
PASSTHROUGH_COLUMNS = [
    "_key",
    "_result",
    "_group",
    "_removed",
    "_scan",
    "_text",
    "row",
    "line",
    "hash",
    "document",
    "a.b",
]


def generate_text(seed: int, n_words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + per_line])
        for start in range(0, n_words, per_line)
    )


LONG_TEXT = generate_text(0, 60_000)

EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\r\n\v\f\n", None),
    (4, "word", "a"),
    (5, generate_text(1, 80), "a"),
    (5, generate_text(1, 80), "a"),
    (5, generate_text(2, 80), "b"),
    (None, generate_text(3, 70), None),
    (None, None, None),
    (6, generate_text(1, 80), "b"),
    (7, LONG_TEXT, "b"),
    (8, "=" * 5_000 + " " * 3_000 + "ab" * 2_000, "b"),
    (
        -9,
        "It's  ÉTÉ\u00a0ΟΔΟΣ \u2003x e\u0301 \u0301 日本語 🙂🙂 \x00\x1c\x85 12,345.6\r\n\n <|endoftext|> we'll ",
        "a",
    ),
]


def make_documents(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def add_constant_columns(docs: DataFrame, *names: str) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in names})


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return add_constant_columns(
        make_documents(spark, EDGE_CASE_ROWS), *PASSTHROUGH_COLUMNS
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Assert that any passthrough columns are unchanged, then count rows by the given columns."""
    assert len(set(df.columns)) == len(df.columns)
    rows = df.toArrow().to_pylist()
    if set(PASSTHROUGH_COLUMNS) & set(df.columns):
        assert all(row[name] == "mine" for row in rows for name in PASSTHROUGH_COLUMNS)
    return Counter(
        tuple(tuple(row[c]) if isinstance(row[c], list) else row[c] for c in columns)
        for row in rows
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
