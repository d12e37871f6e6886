"""Byte-level BPE, with merging and decoding implemented using Spark's higher-order functions.

Encoding runs in one stage without a shuffle. Each task pre-tokenizes its texts into words and emits a word only
on its first occurrence. Spark applies the ranked merges to the bytes of those distinct words, and the task
then concatenates the words' token ids for each text.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import cached_property, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm import words
from barloom.llm.frames import large_literal, bind_once, estimate_task_count

# Pre-tokenization pattern: splits a text into words that are encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup mask for the leading bytes of all UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3"))

# Spark map lookups are linear, so the rank map is hash-bucketed into many small maps.
_N_BUCKETS = 16_381

_SLOTS_PER_SLICE = 1 << 19


class Ranks:
    """A byte-level vocabulary in which a token's id is also the rank of the merge that produces it."""

    def __init__(self, ids: dict[bytes, int]):
        if any(bytes([byte]) not in ids for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a piece for each of the 256 bytes"
            )
        self.ids = ids
        self.size = max(ids.values()) + 1
        self._width = len(str(self.size)) + 1

    @classmethod
    def load(cls, path: str) -> Ranks:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def _halves(self, token: bytes) -> list[bytes]:
        """Return the pair that merges into ``token`` after all lower-rank merges. No other pair can produce it."""
        parts = [token[pos : pos + 1] for pos in range(len(token))]
        token_rank = self.ids[token]
        while len(parts) > 2:
            rank, pos = min(
                (self.ids.get(a + b, token_rank), pos)
                for pos, (a, b) in enumerate(pairwise(parts))
            )
            if rank >= token_rank:
                raise ValueError(f"No merges of lower rank lead to the piece {token!r}")
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return parts

    def _cell(self, token: bytes) -> str:
        """Format a token as a fixed-width cell for merging: a comma and its id, zero-padded to sort by rank."""
        return f",{self.ids[token]:0{self._width - 1}d}"

    @cached_property
    def _rank_map(self) -> list[dict[str, str]]:
        """Hash buckets that map each pair of cells to the merged cell concatenated with that pair."""
        buckets = [{} for _ in range(_N_BUCKETS)]
        for token in self.ids:
            if len(token) > 1:
                pair = "".join(map(self._cell, self._halves(token)))
                buckets[zlib.crc32(pair.encode()) % _N_BUCKETS][pair] = (
                    self._cell(token) + pair
                )
        return buckets

    def encode_word(self, word: Column) -> Column:
        """Encode a non-empty word as token ids.

        Each fold step applies the lowest-rank merge to all its occurrences, left to right. This is equivalent to
        merging one at a time, since any merge it enables has a higher rank, and it keeps long runs cheap.
        """
        width = self._width
        word_bytes = word.cast("binary")
        byte_cells = large_literal(
            [self._cell(bytes([byte])) for byte in range(256)], "array<string>"
        )
        rank_map = large_literal(self._rank_map, "array<map<string,string>>")

        def build_state(cells: Column, done: Column) -> Column:
            return F.struct(cells.cast("binary").alias("cells"), done.alias("done"))

        def merge_lowest_rank(acc: Column, _: Column) -> Column:
            cells = acc["cells"]

            def lookup_merge(pos: Column) -> Column:
                pair = F.substring(cells, pos, 2 * width)
                return rank_map[(F.crc32(pair) % _N_BUCKETS).cast("int")][
                    pair.cast("string")
                ]

            def apply_merge(merge: Column) -> Column:
                pair = F.substring(merge, width + 1, 2 * width)
                merged = F.substring(merge, 1, width)
                return build_state(
                    F.coalesce(F.replace(cells, pair, merged), cells.cast("string")),
                    merge.isNull(),
                )

            positions = F.sequence(F.lit(1), F.length(cells) - width, F.lit(width))
            finished = acc["done"] | (F.length(cells) == width)
            return F.when(finished, acc).otherwise(
                bind_once(
                    F.array_min(F.transform(positions, lookup_merge)), apply_merge
                )
            )

        def extract_ids(final_state: Column) -> Column:
            return F.split(
                F.substr(final_state["cells"].cast("string"), F.lit(2)), ","
            ).cast("array<int>")

        positions = F.sequence(F.lit(1), F.length(word_bytes))
        cells = F.transform(
            positions,
            lambda pos: byte_cells[
                F.conv(F.hex(F.substring(word_bytes, pos, 1)), 16, 10).cast("int")
            ],
        )
        return F.aggregate(
            positions,
            build_state(F.array_join(cells, ""), F.lit(False)),
            merge_lowest_rank,
            extract_ids,
        )

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, returning null if the array is null or contains a null or unknown id."""
        tokens = [None] * self.size
        for token, rank in self.ids.items():
            tokens[rank] = base64.b64encode(token).decode()
        tokens_by_id = large_literal(tokens, "array<binary>")
        # Casts between binary and string preserve the bytes, even for incomplete UTF-8 sequences.
        decoded_tokens = F.transform(
            ids, lambda rank: F.get(tokens_by_id, rank).cast("string")
        )
        return bind_once(
            decoded_tokens,
            lambda parts: F.when(
                ~F.exists(parts, F.isnull), F.array_join(parts, "").cast("binary")
            ),
        )


def _split_phrases(texts: pa.StringArray) -> words.WordBatch:
    """Split before each space not followed by whitespace. A ``SPLIT_PATTERN`` match always starts there."""
    data, offsets = words.to_utf8_buffer(texts)
    byte_values = np.frombuffer(data, np.uint8)
    space_positions = np.flatnonzero(byte_values[:-1] == ord(" "))
    is_boundary = np.zeros(len(byte_values) + 1, bool)
    is_boundary[
        space_positions[~_MAY_START_SPACE[byte_values[space_positions + 1]]]
    ] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return words.WordBatch(
        words.from_utf8_buffer(data, boundaries), np.searchsorted(boundaries, offsets)
    )


def _assign_word_slots(
    batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each text's words as ``slots``, listing unseen words in ``new`` from slot ``first_new``."""
    lexicon = words.Lexicon(capacity)
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    for batch in batches:
        for rows, texts in words.iter_text_slices(batch["text"]):
            phrases = _split_phrases(texts)
            encoded_phrases = phrases.values.dictionary_encode()
            matches = pa.array(
                list(map(pretokenize, words.as_list(encoded_phrases.dictionary))),
                pa.list_(pa.string()),
            )
            slots, first_new = lexicon.add(matches.values)
            slots = phrases.concat_by_text(
                pa.ListArray.from_arrays(matches.offsets, slots).take(
                    encoded_phrases.indices
                )
            )
            lexicon_sizes = np.maximum.accumulate(
                np.append(first_new, slots.values.to_numpy() + 1)
            )[slots.offsets.to_numpy()]
            new_words = pa.ListArray.from_arrays(
                lexicon_sizes - first_new, lexicon.words[first_new:]
            )
            yield pa.record_batch(
                {
                    "row": batch["row"][rows],
                    "slots": slots,
                    "first_new": lexicon_sizes[:-1],
                    "new": new_words,
                }
            )


def _resolve_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Resolve slots to token ids, using the encoded words from the current and earlier rows of the task."""
    ids_by_slot = pa.array([], pa.list_(pa.int32()))
    for batch in batches:
        first_new = batch["first_new"].to_numpy()
        n_slots = pc.list_value_length(batch["slots"])
        eviction_offsets = (
            words.sizes_to_offsets(pc.list_value_length(batch["new"]).to_numpy())[:-1]
            - first_new
        )
        for rows in words.find_runs(
            eviction_offsets, words.assign_slice_ids(n_slots, _SLOTS_PER_SLICE)
        ):
            ids_by_slot = pa.concat_arrays(
                [
                    ids_by_slot[: first_new[rows.start]],
                    batch["new"][rows].flatten().cast(ids_by_slot.type),
                ]
            )
            slots = words.WordBatch(
                batch["slots"][rows].flatten(),
                words.sizes_to_offsets(n_slots[rows].to_numpy()),
            )
            ids = slots.concat_by_text(ids_by_slot.take(slots.values))
            yield pa.record_batch(
                {
                    "row": batch["row"][rows],
                    "ids": ids,
                    "packed_ids": words.packed_ids(ids),
                }
            )


def encode(
    docs: DataFrame, vocabulary: Ranks, lexicon_size: int = words.LEXICON_SIZE
) -> DataFrame:
    """Replace ``text`` with token ``ids`` and ``packed_ids``, the same ids packed as little-endian uint32.

    There are no special tokens. A null or empty text has no ids, duplicate rows are preserved, empty input
    gives no rows, and input columns that share an output column's name are overwritten. ``lexicon_size`` limits
    the number of words cached per task, and does not affect the result.
    """
    words.use_small_batches(docs.sparkSession)
    passthrough_columns = docs.drop("text", "ids", "packed_ids").columns
    aliased_columns = [
        F.col("`" + name.replace("`", "``") + "`").alias(f"c{index}")
        for index, name in enumerate(passthrough_columns)
    ]
    input_df = docs.select(
        F.struct(*aliased_columns or [F.lit(0)]).alias("row"),
        F.col("text").cast("string"),
    )
    row_schema = input_df.select("row").schema.toDDL()
    slots_schema = (
        f"{row_schema}, slots array<int>, first_new bigint, new array<string>"
    )
    return (
        input_df.coalesce(estimate_task_count(input_df))
        .mapInArrow(partial(_assign_word_slots, capacity=lexicon_size), slots_schema)
        .withColumn(
            "new", F.transform("new", lambda word: vocabulary.encode_word(word))
        )
        .mapInArrow(
            _resolve_token_ids, f"{row_schema}, ids array<int>, packed_ids binary"
        )
        .select(
            *(
                F.col(f"row.c{index}").alias(name)
                for index, name in enumerate(passthrough_columns)
            ),
            "ids",
            "packed_ids",
        )
    )
