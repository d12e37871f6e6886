"""Deduplicate blocks of lines across the corpus using content-defined chunking and sliding windows.

Chunk boundaries come from a rolling hash over the last few line hashes, so a block is split the same way
wherever it appears and an edit only affects adjacent chunks. A short block, or the edge of a long one, may
share a chunk with unrelated lines. Every sliding window of the minimum chunk length is therefore compared
too, so a duplicate block is removed in full regardless of chunk boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    document_key,
    bind_once,
    lookup,
    save,
    get_temp_column_name,
    remove_lines,
)
from barloom.llm.words import as_list, map_texts

# The rolling hash is a polynomial in this base, modulo a Mersenne prime.
_HASH_BASE = 1_000_003
_HASH_MODULUS = (1 << 61) - 1

_SPAN_TYPE = pa.struct(
    {
        "first_line": pa.int32(),
        "n_lines": pa.int32(),
        "hash": pa.int64(),
        "is_chunk": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChunkingSettings:
    """Settings for content-defined chunking.

    A chunk ends where the hash of the last ``window`` lines is divisible by ``divisor``. Chunks have between
    ``min_lines`` and ``max_lines`` non-blank lines; a shorter remainder is merged into the last chunk.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def _cuts(self, hashes: list[int]) -> list[int]:
        boundaries = [0]
        rolling_hash = 0
        oldest_factor = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        for position, incoming_hash in enumerate(hashes, 1):
            outgoing_hash = (
                hashes[position - 1 - self.window] if position > self.window else 0
            )
            rolling_hash = (
                rolling_hash * _HASH_BASE
                + incoming_hash
                - outgoing_hash * oldest_factor
            ) % _HASH_MODULUS
            size = position - boundaries[-1]
            if size >= self.max_lines or (
                size >= self.min_lines and rolling_hash % self.divisor == 0
            ):
                boundaries.append(position)
        if len(hashes) - boundaries[-1] < self.min_lines:
            boundaries.pop()
        return [*boundaries, len(hashes)]

    def spans(self, text: bytes) -> list[tuple[int, int, int, bool]]:
        """Return the chunks, followed by all other sliding windows of ``min_lines`` non-blank lines.

        Each span is a ``(first_line, n_lines, hash, is_chunk)`` tuple.
        """
        lines = text.split(b"\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        boundaries = self._cuts(
            [xxhash.xxh3_64_intdigest(lines[i]) for i in nonblank_indices]
        )
        spans = {
            (nonblank_indices[start], nonblank_indices[end - 1] + 1): True
            for start, end in pairwise(boundaries)
        }
        for first, last in zip(
            nonblank_indices, nonblank_indices[self.min_lines - 1 :]
        ):
            spans.setdefault((first, last + 1), False)
        return [
            (
                start,
                end - start,
                self.chunk_hash(b"\n".join(lines[start:end])),
                is_chunk,
            )
            for (start, end), is_chunk in spans.items()
        ]

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return ``(first_line, n_lines, hash)`` for each chunk. Chunks include their interior blank lines."""
        return [
            (first, n_lines, digest)
            for first, n_lines, digest, is_chunk in self.spans(text)
            if is_chunk
        ]

    def chunk_hash(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> 1


def _extract_span_locations(docs: DataFrame, chunking: ChunkingSettings) -> DataFrame:
    def extract_spans(texts: pa.StringArray) -> pa.Array:
        return pa.array(
            [chunking.spans(text) for text in as_list(texts.cast(pa.binary()))],
            pa.list_(_SPAN_TYPE),
        )

    spans = map_texts(
        lambda: extract_spans,
        "array<struct<first_line:int,n_lines:int,hash:bigint,is_chunk:boolean>>",
    )
    return (
        docs.select(document_key().alias("document"), spans.alias("spans"))
        .select("document", F.inline_outer("spans"))
        .filter(F.col("hash").isNotNull())
        .select(
            F.struct("document", "first_line", "n_lines", "is_chunk").alias("place"),
            "hash",
        )
    )


def _find_duplicate_candidates(docs: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the location and bytes of each chunk or window whose hash occurs more than once.

    Unique spans are removed by an anti-join on location, which avoids join skew from frequent hashes.
    """
    location_bounds = locations.groupBy("hash").agg(
        F.min("place").alias("place"), F.max("place").alias("last")
    )
    candidates = locations.join(
        location_bounds.filter("place = last"), "place", "left_anti"
    )
    candidates_by_doc = candidates.groupBy(
        F.col("place.document").alias("document")
    ).agg(F.collect_set("place").alias("places"))

    def extract_span_bytes(lines):
        def with_bytes(location):
            chunk = F.array_join(
                F.slice(lines, location["first_line"] + 1, location["n_lines"]), "\n"
            )
            return F.struct(
                location.alias("place"), chunk.cast("binary").alias("bytes")
            )

        return F.transform("places", with_bytes)

    texts = docs.select(document_key().alias("document"), "text")
    candidate_docs = texts.join(
        save(candidates_by_doc).hint("shuffle_hash"), "document"
    )
    return candidate_docs.select(
        F.inline(bind_once(F.split("text", "\n"), extract_span_bytes))
    )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingSettings = ChunkingSettings()
) -> DataFrame:
    """Remove from ``text`` every block of at least ``min_lines`` lines that is byte-identical to an earlier block.

    Blocks are ordered by ``doc_id`` (nulls last, ties broken by text hash), then by position in the text.
    Blank lines do not count toward a block's length, but interior ones are removed with it. A block may overlap
    its earlier occurrence, so three or more consecutive identical lines collapse to one. The first occurrence
    of a line containing a word is always kept.

    Adds ``n_removed_chunks`` (duplicate content-defined chunks), ``n_removed_lines`` (all removed lines, whether
    or not they were in such a chunk) and ``emptied`` (true if removal left no words).

    Rows with the same ID and text are treated as one document and get the same result. Null, empty and
    single-line texts are unchanged. Empty input returns no rows, and existing columns with the same name as
    an output column are replaced.
    """
    candidates = save(
        _find_duplicate_candidates(docs, save(_extract_span_locations(docs, chunking)))
    )
    first_occurrences = candidates.groupBy("bytes").agg(F.min("place").alias("place"))
    line_ranges = F.transform(
        "spans",
        lambda span: F.sequence(span.first_line, span.first_line + span.n_lines - 1),
    )
    n_chunks = F.array_size(F.filter("spans", lambda span: span.is_chunk))
    duplicates = save(
        candidates.select("place")
        .join(first_occurrences, "place", "left_anti")
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.collect_set(F.col("place").dropFields("document")).alias("spans"))
        .select(
            "document",
            F.array_distinct(F.flatten(line_ranges)).alias("numbers"),
            n_chunks.alias("n_chunks"),
        )
    )
    temp_name = get_temp_column_name(docs, "_removed")
    line_numbers = F.col(temp_name)["numbers"]
    output_cols = {
        "text": remove_lines(F.col("text"), line_numbers),
        "n_removed_chunks": F.coalesce(F.col(temp_name)["n_chunks"], F.lit(0)).cast(
            "long"
        ),
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
    }
    return (
        lookup(docs, document_key(), duplicates, temp_name, hashed=True)
        .withColumns(output_cols)
        .withColumn("emptied", line_numbers.isNotNull() & ~F.col("text").rlike(r"\S"))
        .drop(temp_name)
    )
