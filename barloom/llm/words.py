"""Arrow helpers for word-level processing, with per-task caching so that each distinct word is processed once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Number of bytes or list items a task processes at a time, regardless of Spark's batch size.
SLICE_SIZE = 4 << 20

# A task resets its lexicon once it holds more than this many words.
LEXICON_SIZE = 2_000_000

# Matches a run of ASCII letters, digits and non-ASCII characters.
_PLAIN_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALIZATION_TABLE = bytes(
    byte if _PLAIN_WORD.match(chr(byte)) else 32 for byte in range(256)
).lower()


class WordBatch(NamedTuple):
    """Flattened words for a batch of texts. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.Array
    offsets: np.ndarray

    def sum_by_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def concat_by_text(self, word_values: pa.ListArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            word_values.offsets.take(self.offsets), word_values.values
        )


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of ``sizes`` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:], dtype=np.int64)
    return offsets


def find_runs(*labels: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive rows with identical labels."""
    boundaries = (
        np.flatnonzero(np.any([label[1:] != label[:-1] for label in labels], axis=0))
        + 1
    )
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(labels[0])])
        if start < end
    ]


def assign_slice_ids(sizes: pa.Array, limit: int = SLICE_SIZE) -> np.ndarray:
    """Assign slice ids for :func:`find_runs`, so that each slice's size exceeds ``limit`` by at most one row."""
    return sizes_to_offsets(sizes.fill_null(0).to_numpy())[:-1] // limit


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[slice, pa.StringArray]]:
    """Split a batch into smaller slices, replacing null texts with empty strings."""
    for row_slice in find_runs(assign_slice_ids(pc.binary_length(texts))):
        yield row_slice, texts[row_slice].cast(pa.string()).fill_null("")


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to 1 MB, unless the user has configured a size.

    With Spark's default of 64 MB, a worker's socket can fill up in both directions, deadlocking the task.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 1 << 20)


def map_texts(
    make_mapper: Callable[[], Callable[[pa.StringArray], pa.Array]], kind: str
) -> Column:
    """Apply an Arrow UDF to slices of the ``text`` column, calling ``make_mapper`` once per task."""

    def map_text_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        mapper = make_mapper()
        for batch in batches:
            for _, texts in iter_text_slices(batch):
                yield mapper(texts)

    use_small_batches(SparkSession.active())
    return F.arrow_udf(map_text_batches, kind)(F.col("text").cast("string"))


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def as_list(strings: pa.Array) -> list:
    """Convert to a list of Python strings or bytes. Several times faster than ``to_pylist``."""
    return strings.to_numpy(zero_copy_only=False).tolist()


def to_utf8_buffer(texts: pa.StringArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts, along with their byte offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def from_utf8_buffer(data: bytes, offsets: np.ndarray) -> pa.StringArray:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def split_on_whitespace(texts: pa.StringArray) -> WordBatch:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.binary_length(parts.values).to_numpy() > 0
    return WordBatch(
        parts.values.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[parts.offsets.to_numpy()],
    )


def extract_normalized_words(texts: pa.StringArray) -> WordBatch:
    """Extract the words matching ``_PLAIN_WORD``, lowercasing ASCII letters only."""
    data, offsets = to_utf8_buffer(texts)
    return split_on_whitespace(
        from_utf8_buffer(data.translate(_NORMALIZATION_TABLE), offsets)
    )


def extract_normalized_words_from_text(text: str) -> list[bytes]:
    """Single-text version of :func:`extract_normalized_words` that returns UTF-8 bytes."""
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def find_word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end character offsets of each ``_PLAIN_WORD`` match in the original text."""
    return [match.span() for match in _PLAIN_WORD.finditer(text)]


def packed_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of ids as little-endian unsigned 32-bit integers."""
    data = ids.values.to_numpy().astype("<u4").tobytes()
    return from_utf8_buffer(data, 4 * ids.offsets.to_numpy()).view(pa.binary())


class Lexicon:
    """Assigns sequential ids to the words in a task, starting from 0, in first-seen order."""

    def __init__(self, capacity: int = LEXICON_SIZE):
        self.capacity = capacity
        self.words = pa.array([], pa.string())

    def add(self, words: pa.Array) -> tuple[np.ndarray, int]:
        """Add unseen words, and return each word's id and the first new id (0 after a reset)."""
        if len(self.words) > self.capacity:
            self.words = self.words[:0]
        encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self.words, encoded.dictionary).fill_null(-1).to_numpy()
        )
        word_ids = np.full(len(encoded.dictionary), -1, np.int32)
        word_ids[dict_indices[dict_indices >= 0]] = np.flatnonzero(dict_indices >= 0)
        new_indices = np.flatnonzero(word_ids < 0)
        first_new_id = len(self.words)
        word_ids[new_indices] = first_new_id + np.arange(len(new_indices))
        self.words = pa.concat_arrays(
            [self.words, encoded.dictionary.take(new_indices)]
        )
        return word_ids[encoded.indices.to_numpy()], first_new_id


class WordCache:
    """Memoizes a per-word function within a task, evaluating it only for uncached words."""

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        capacity: int = LEXICON_SIZE,
    ):
        self.compute = compute
        self.lexicon = Lexicon(capacity)
        self.results = pa.array([], kind)

    def __call__(self, words: pa.Array) -> pa.Array:
        word_ids, first_new_id = self.lexicon.add(words)
        new_results = pa.array(
            self.compute(as_list(self.lexicon.words[first_new_id:])), self.results.type
        )
        self.results = pa.concat_arrays([self.results[:first_new_id], new_results])
        return self.results.take(word_ids)
