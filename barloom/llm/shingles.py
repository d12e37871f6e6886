"""Word shingle sets, sorted by ascending frequency, for a prefix-filtered similarity join."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import lookup, save
from barloom.llm.words import (
    as_list,
    map_texts,
    sizes_to_offsets,
    split_on_whitespace,
    to_struct_array,
)

# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Similarity:
    """Shingle size (``words``) and minimum Jaccard similarity (``threshold``) for near-duplicate matching.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than the shingle size is one shingle.
    Shingles are compared by 64-bit hash. The threshold check uses integer arithmetic, so a similarity exactly
    equal to the threshold is a match.
    """

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    def reaches(self, numerator, denominator):
        """Check whether ``numerator / denominator`` is at least the threshold, for columns or arrays of longs."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def links(self, overlap, size, other_size):
        return self.reaches(overlap, size + other_size - overlap)


def text_digest() -> Column:
    """Return the text's SHA-256 digest truncated to 128 bits. Null is treated as an empty string."""
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _window_hashes(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - window_size + 1, 0), np.uint64)
    for offset in range(window_size):
        hashes = (
            hashes
            ^ (hashes >> np.uint64(29))
            ^ word_hashes[offset : offset + len(hashes)]
        ) * _HASH_MULTIPLIER
    return hashes


def _shingle_sets(shingle_size: int, sample_fraction: float = 1.0) -> Column:
    """Return each text's shingle set ``size`` and, as ``tokens``, its hashes in the lowest ``sample_fraction`` of the range."""
    max_hash = np.uint64(min(int(sample_fraction * 2**64), 2**64 - 1))

    def compute_shingles(texts: pa.StringArray) -> pa.Array:
        words = split_on_whitespace(pc.ascii_lower(texts))
        encoded_words = words.values.cast(pa.binary()).dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, as_list(encoded_words.dictionary)), np.uint64
        )
        word_hashes = word_hashes[encoded_words.indices.to_numpy()]
        window_hashes = _window_hashes(word_hashes, shingle_size)
        sizes = []
        tokens = []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_size:
                shingles = np.sort(window_hashes[start : end - shingle_size + 1])
                shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                shingles = _window_hashes(word_hashes[start:end], max(end - start, 1))
            sizes.append(len(shingles))
            tokens.append(shingles[shingles <= max_hash])
        offsets = sizes_to_offsets([len(text_tokens) for text_tokens in tokens])
        token_lists = pa.ListArray.from_arrays(
            offsets, np.concatenate(tokens).view(np.int64)
        )
        return to_struct_array(size=pa.array(sizes, pa.int64()), tokens=token_lists)

    return map_texts(lambda: compute_shingles, "size bigint, tokens array<bigint>")


def deduplicate_texts(docs: DataFrame, settings: Similarity) -> DataFrame:
    """Materialize one row per distinct text: ``digest``, minimum ``doc_id``, ``copies``, set ``size`` and ``node`` ID.

    ``probes`` samples the text's shingles by hash range, at twice the fraction that a near-duplicate may lack.
    """
    shingles = _shingle_sets(settings.words, 2 * (1 - settings.threshold))
    return save(
        docs.select("doc_id", text_digest().alias("digest"), shingles.alias("set"))
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.first("set").alias("set"),
        )
        .select(
            "digest",
            "doc_id",
            "copies",
            "set.size",
            F.col("set.tokens").alias("probes"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _filter_candidate_texts(texts: DataFrame, settings: Similarity) -> DataFrame:
    """Prune texts whose entire prefix would consist of shingles unique to that text.

    The probes give a lower bound on the number of such shingles, so a text with a near-duplicate is never pruned.
    """
    singleton_counts = (
        texts.select("node", F.explode("probes").alias("token"))
        .groupBy("token")
        .agg(F.count("*").alias("frequency"), F.max("node").alias("node"))
        .filter("frequency = 1")
        .groupBy("node")
        .agg(F.count("*").alias("n_private"))
    )
    size = F.col("size")
    return (
        texts.filter(size > 0)
        .join(singleton_counts, "node", "left")
        .filter(settings.reaches(size - F.coalesce("n_private", F.lit(0)), size))
        .select(F.struct("doc_id", "digest").alias("document"), "node")
    )


def build_sorted_shingle_sets(
    docs: DataFrame, texts: DataFrame, settings: Similarity
) -> DataFrame:
    """Materialize one row per candidate text: ``node``, ``size`` and ``tokens`` sorted by ascending frequency.

    A shingle's frequency is the number of candidate texts that contain it. Shingles unique to one text would
    sort first and can never match, so they count towards ``size`` but are omitted from ``tokens``.
    """
    join_key = F.struct("doc_id", text_digest().alias("digest")).alias("document")
    # A shuffle hash join avoids sorting the texts and keeps the plan the same at any input size.
    shingle_sets = save(
        docs.select(join_key, "text")
        .join(
            save(_filter_candidate_texts(texts, settings)).hint("shuffle_hash"),
            "document",
        )
        .dropDuplicates(["node"])
        .select("node", _shingle_sets(settings.words).alias("set"))
        .select("node", "set.*")
    )
    tokens = shingle_sets.select("node", "size", F.explode("tokens").alias("token"))
    shared_tokens = save(
        tokens.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("shared.frequency", "token")))[
        "token"
    ]
    return save(
        lookup(tokens, F.col("token"), shared_tokens, "shared", weight="frequency")
        .filter(F.col("shared").isNotNull())
        .groupBy("node", "size")
        .agg(sorted_tokens.alias("tokens"))
        .filter(settings.reaches(F.size("tokens").cast("long"), F.col("size")))
    )
