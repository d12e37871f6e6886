"""Detect benchmark contamination in a corpus, with one Aho-Corasick automaton and one scan of each text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import pairwise
from math import isqrt

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from barloom.llm.frames import document_key, lookup, save, get_temp_column_name
from barloom.llm.words import (
    WordBatch,
    map_texts,
    find_word_spans,
    extract_normalized_words,
    to_struct_array,
)

_HIT_FIELDS = ["start", "end", "first_word", "end_word"]
_HITS_TYPE = pa.list_(
    pa.struct(
        [*((field, pa.int32()) for field in _HIT_FIELDS), ("item_id", pa.string())]
    )
)
_SCAN_SCHEMA = "n_words bigint, hits array<struct<start:int,end:int,first_word:int,end_word:int,item_id:string>>"


class _BenchmarkMatcher:
    """An Aho-Corasick matcher over the word n-grams of a batch of benchmark texts.

    Each word's index in the benchmark vocabulary is encoded as two symbols from disjoint alphabets. This aligns
    matches to word boundaries, lets match offsets map to word positions, and keeps the trie narrow and shallow.
    """

    def __init__(self, items: list[Row], window: int):
        words = extract_normalized_words(
            pa.array([item.text for item in items], pa.string())
        )
        self.vocabulary = words.values.unique()
        item_ids_by_pattern = defaultdict(set)
        for item, encoded in zip(items, self._spell(words), strict=True):
            length = min(2 * window, len(encoded))
            for start in range(0, len(encoded) - length + 1, 2) if encoded else ():
                item_ids_by_pattern[encoded[start : start + length]].add(item.item_id)
        self.automaton = ahocorasick.Automaton() if item_ids_by_pattern else None
        for pattern, item_ids in item_ids_by_pattern.items():
            self.automaton.add_word(pattern, (len(pattern) // 2, tuple(item_ids)))
        if item_ids_by_pattern:
            self.automaton.make_automaton()

    def _spell(self, words: WordBatch) -> list[str]:
        base = isqrt(len(self.vocabulary)) + 1
        word_ids = (
            pc.index_in(words.values, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        symbols = np.column_stack([1 + word_ids // base, 1 + base + word_ids % base])
        encoded = symbols.astype("<u4").tobytes().decode("utf-32-le")
        return [
            encoded[2 * start : 2 * end]
            for start, end in pairwise(words.offsets.tolist())
        ]

    def _hits(self, encoded: str, text: pa.StringScalar) -> list[tuple]:
        """Merge each item's overlapping n-gram matches into hits, with their offsets in the original text."""
        intervals_by_item = defaultdict(list)
        for last_symbol, (length, item_ids) in (
            self.automaton.iter(encoded) if self.automaton else ()
        ):
            end = last_symbol // 2 + 1
            for item_id in item_ids:
                start = end - length
                intervals = intervals_by_item[item_id]
                while intervals and intervals[-1][1] > start:
                    start = min(start, intervals.pop()[0])
                intervals.append((start, end))
        spans = find_word_spans(text.as_py()) if intervals_by_item else []
        return [
            (spans[a][0], spans[b - 1][1], a, b, item_id)
            for item_id, bounds in intervals_by_item.items()
            for a, b in bounds
        ]

    def scan(self, texts: pa.StringArray) -> pa.Array:
        words = extract_normalized_words(texts)
        hits = [
            self._hits(encoded, text)
            for encoded, text in zip(self._spell(words), texts, strict=True)
        ]
        return to_struct_array(
            n_words=np.diff(words.offsets), hits=pa.array(hits, _HITS_TYPE)
        )


def _scan(items: list[Row], window: int) -> Column:
    matcher = _BenchmarkMatcher(items, window)
    return map_texts(lambda: matcher.scan, _SCAN_SCHEMA)


def _batch_items(items: DataFrame, max_bytes: int) -> Iterator[tuple[list[Row], bool]]:
    """Yield ``(batch, is_last)`` with batches of at most ``max_bytes``. An oversized item gets its own batch."""
    batch, batch_bytes = [], 0
    for item in items.toLocalIterator():
        item_bytes = len(item.text.encode()) + len(item.item_id)
        if batch and batch_bytes + item_bytes > max_bytes:
            yield batch, False
            batch, batch_bytes = [], 0
        batch.append(item)
        batch_bytes += item_bytes
    yield batch, True


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    fields: Sequence[str] = ("text",),
    max_automaton_bytes: int = 2 << 20,
) -> DataFrame:
    """Flag document spans that match ``window`` consecutive words of a benchmark item, or all of a shorter item.

    ``benchmark`` has an ``item_id`` and the text columns ``fields``, such as a question and an answer.
    ASCII case, punctuation and spacing are ignored. Adds ``n_words``; ``hits``, each with its item id and its
    character and word offsets in the original text; ``n_hit``, the number of words covered by any hit;
    ``item_ids``, sorted as strings; and ``contaminated``.

    Each automaton holds at most ``max_automaton_bytes`` of benchmark text, and uses about 150 times that much
    memory per task. A benchmark within the limit needs no shuffle. A larger one gives the same result with one
    scan per batch.

    Texts that are null or have no words never match, in either input. Rows sharing an ``item_id`` form one item,
    and a null id is treated as the empty string. An n-gram shared by several items counts for each, and duplicate
    documents are preserved. An empty benchmark flags nothing, and input columns that share an output column's
    name are overwritten.
    """
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, F.explode(F.array(*fields)).alias("text")).filter(
        "text != ''"
    )
    scan_column = get_temp_column_name(docs, "_scan")
    prior_hits_column = get_temp_column_name(docs, "_earlier")
    batch_hit_dfs = []
    for batch, is_last in _batch_items(items, max_automaton_bytes):
        scanned_df = docs.withColumn(scan_column, _scan(batch, window))
        if not is_last:
            hits_df = scanned_df.select(
                document_key().alias("document"),
                F.explode_outer(f"{scan_column}.hits").alias("hit"),
            )
            batch_hit_dfs.append(save(hits_df.filter("hit IS NOT NULL")))
    hits = F.col(scan_column)["hits"]
    if batch_hit_dfs:
        prior_hits_df = (
            reduce(DataFrame.union, batch_hit_dfs)
            .groupBy("document")
            .agg(F.collect_set("hit").alias("hits"))
        )
        scanned_df = lookup(
            scanned_df, document_key(), prior_hits_df, prior_hits_column
        )
        hits = F.concat(hits, F.coalesce(F.col(prior_hits_column)["hits"], F.array()))
    matched_positions = F.flatten(
        F.transform(
            hits, lambda hit: F.sequence(hit["first_word"], hit["end_word"] - 1)
        )
    )
    output_columns = {
        "n_words": F.col(scan_column)["n_words"],
        "hits": F.sort_array(hits),
        "n_hit": F.size(F.array_distinct(matched_positions)).cast("long"),
        "item_ids": F.sort_array(F.array_distinct(hits["item_id"])),
        "contaminated": F.size(hits) > 0,
    }
    return scanned_df.withColumns(output_columns).drop(scan_column, prior_hits_column)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, returning only the input columns."""
    nested_df = docs.select("doc_id", "text", F.struct("*").alias("row"))
    return (
        find_contamination(nested_df, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )
