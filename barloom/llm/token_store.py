"""Compressed on-disk storage for token IDs, with random access to individual documents.

Each document is one zstandard frame. Short frames compress poorly on their own, so all frames
share a dictionary trained on serialized ID arrays. A store has the following layout::

    manifest.json   the token ID dtype and the dictionary's SHA-256; written last
    dictionary      the zstandard dictionary; empty if there was too little training data
    frames/         per shard, a skippable frame with the dictionary's hash, then the documents by doc_id
    index/          Parquet: doc_id, shard, offset, n_bytes, n_tokens, and start within the shard
    shards/         Parquet: shard, its file, and the total token count of all preceding shards

Each task attempt writes its own file, which only becomes part of the store through the index that Spark
commits. Failed or duplicate task attempts therefore cannot corrupt the store.
"""

from __future__ import annotations

import hashlib
import json
import os
import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barloom.llm import words
from barloom.llm.frames import bounded_sample, estimate_task_count
from barloom.sources import folders

# Magic number of a skippable frame, which all zstandard readers ignore.
_SKIPPABLE_FRAME = 0x184D2A50

_INDEX_SCHEMA = "shard int, file string, offset bigint, n_bytes bigint, n_tokens bigint, start bigint"
_DOCUMENT_SCHEMA = "start bigint, n_bytes bigint, ids array<int>, packed_ids binary"
_TEXTS_PER_CALL = 5_000
_IDS_PER_READ = 1 << 20


def _separate_punctuation(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a-z and a period or comma, so trailing punctuation does not cause word cache misses."""
    data, offsets = words.to_utf8_buffer(texts)
    codes = np.frombuffer(data, np.uint8)
    positions = np.flatnonzero((codes[1:] == ord(".")) | (codes[1:] == ord(","))) + 1
    positions = positions[
        (codes[positions - 1] >= ord("a")) & (codes[positions - 1] <= ord("z"))
    ]
    return words.from_utf8_buffer(
        np.insert(codes, positions, ord(" ")).tobytes(),
        offsets + np.searchsorted(positions, offsets),
    )


@dataclass(frozen=True)
class Encoding:
    """A JSON-serialized ``tokenizers`` tokenizer and the end-of-document token ID.

    ``by_word`` encodes each distinct word only once per task, which is several times faster. It requires a
    tokenizer that drops whitespace and encodes a word separately from a trailing period or comma.
    """

    tokenizer_json: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(cls, path: str, end_id: int, by_word: bool = False) -> Encoding:
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)

    def id_type(self) -> str:
        """Return the narrowest dtype that fits every ID. Rejects ``by_word`` if the tokenizer encodes whitespace."""
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        probe_texts = [" One\ttwo,  3 e.g\n", "One", "two", ",", "3", "e", ".g"]
        encoded_text, *encoded_words = tokenizer.encode_batch(
            probe_texts, add_special_tokens=False
        )
        if self.by_word and encoded_text.ids != [
            token_id for word in encoded_words for token_id in word.ids
        ]:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot work word by word"
            )
        return (
            "<u2"
            if max(self.end_id, *tokenizer.get_vocab().values()) < 1 << 16
            else "<u4"
        )

    def serializer(self, id_type: str) -> Callable[[pa.StringArray], list[bytes]]:
        """Build a per-task function that encodes texts as serialized token ID arrays."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self.tokenizer_json)
        end_bytes = np.array([self.end_id], id_type).tobytes()
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(texts: list[str]) -> list[list[int]]:
            batches = (
                texts[start : start + _TEXTS_PER_CALL]
                for start in range(0, len(texts), _TEXTS_PER_CALL)
            )
            return [
                encoded.ids
                for batch in batches
                for encoded in tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]

        encode_words = words.WordCache(encode, pa.list_(pa.int32()))

        def serialize(texts: pa.StringArray) -> list[bytes]:
            if self.by_word:
                split_words = words.split_on_whitespace(_separate_punctuation(texts))
                ids = split_words.concat_by_text(encode_words(split_words.values))
            else:
                ids = pa.array(encode(words.as_list(texts)), pa.list_(pa.int32()))
            return [
                token_ids.values.to_numpy().astype(id_type).tobytes() + end_bytes
                for token_ids in ids
            ]

        return serialize


@dataclass(frozen=True)
class CompressionSettings:
    """Zstandard compression settings.

    The dictionary is trained on at most ``max_samples`` documents, each with at most ``max_sample_bytes`` of text.
    """

    level: int = 3
    dictionary_bytes: int = 110 << 10
    max_samples: int = 2_000
    max_sample_bytes: int = 4_096


def _to_absolute_path(folder: str) -> str:
    return folder if ":/" in folder else os.path.abspath(folder)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(_to_absolute_path(folder))


def _train_dictionary(
    docs: DataFrame, encoding: Encoding, id_type: str, compression: CompressionSettings
) -> bytes:
    def make_serializer() -> Callable[[pa.StringArray], pa.Array]:
        serialize = encoding.serializer(id_type)
        return lambda texts: pa.array(serialize(texts), pa.binary())

    short_docs = docs.filter(
        F.octet_length("text").between(1, compression.max_sample_bytes)
    )
    serialized_docs = bounded_sample(short_docs, compression.max_samples).select(
        words.map_texts(make_serializer, "binary")
    )
    samples = sorted({bytes(row[0]) for row in serialized_docs.collect()})
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few samples. Fall back to compressing without a dictionary.
        return b""


@dataclass(frozen=True)
class TokenStore:
    """A token store. Its folder must be accessible to both Spark and Arrow, including from the executors."""

    folder: str
    id_type: str
    dictionary: bytes

    @property
    def dictionary_sha256(self) -> str:
        return hashlib.sha256(self.dictionary).hexdigest()

    @property
    def _header(self) -> bytes:
        return struct.pack("<II", _SKIPPABLE_FRAME, 32) + bytes.fromhex(
            self.dictionary_sha256
        )

    def _zstd_options(self) -> dict:
        return (
            {"dict_data": zstandard.ZstdCompressionDict(self.dictionary)}
            if self.dictionary
            else {}
        )

    def write_shard(
        self, batches: Iterator[pa.RecordBatch], encoding: Encoding, level: int
    ):
        """Write one partition's documents to a new shard file and yield their index rows."""
        serialize = encoding.serializer(self.id_type)
        compressor = zstandard.ZstdCompressor(
            level, write_checksum=True, write_dict_id=False, **self._zstd_options()
        )
        (filesystem, path), shard = (
            _resolve_filesystem(self.folder),
            TaskContext.get().partitionId(),
        )
        filename = f"{shard:07d}-{uuid.uuid4().hex}.zst"
        byte_offset = len(self._header)
        token_offset = 0
        with filesystem.open_output_stream(
            f"{path}/frames/{filename}", compression=None
        ) as out:
            out.write(self._header)
            for batch in batches:
                for row_slice, texts in words.iter_text_slices(batch["text"]):
                    arrays = serialize(texts)
                    frames = [compressor.compress(array) for array in arrays]
                    out.write(b"".join(frames))
                    byte_offsets = byte_offset + words.sizes_to_offsets(
                        list(map(len, frames))
                    )
                    token_offsets = (
                        token_offset
                        + words.sizes_to_offsets(list(map(len, arrays)))
                        // np.dtype(self.id_type).itemsize
                    )
                    byte_offset, token_offset = byte_offsets[-1], token_offsets[-1]
                    yield pa.record_batch(
                        {
                            "doc_id": batch["doc_id"][row_slice],
                            "shard": np.full(len(frames), shard, np.int32),
                            "file": pa.repeat(filename, len(frames)),
                            "offset": byte_offsets[:-1],
                            "n_bytes": np.diff(byte_offsets),
                            "n_tokens": np.diff(token_offsets),
                            "start": token_offsets[:-1],
                        }
                    )

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        """Open a completed store and verify its dictionary checksum against the manifest."""
        filesystem, path = _resolve_filesystem(folder)
        with filesystem.open_input_stream(f"{path}/manifest.json") as source:
            manifest = json.loads(source.read())
        with filesystem.open_input_stream(f"{path}/dictionary") as source:
            store = cls(_to_absolute_path(folder), manifest["id_type"], source.read())
        if store.dictionary_sha256 != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} is not the one that the store was written with"
            )
        return store

    def read(self, spark: SparkSession, doc_ids: list | None = None) -> DataFrame:
        """Read all documents, or only the frames for ``doc_ids`` if given.

        Returns ``doc_id``, ``start`` (the token count of all preceding documents), the frame's ``n_bytes``,
        ``ids``, and ``packed_ids`` (the IDs as little-endian unsigned 32-bit integers).
        """
        index, shards = (
            spark.read.parquet(f"{self.folder}/{name}") for name in ("index", "shards")
        )
        n_tasks = max(shards.count(), 1)
        if doc_ids is not None:
            index = index.filter(F.col("doc_id").isin(doc_ids))
            n_tasks = min(n_tasks, len(doc_ids) + 1)
        schema = f"{index.select('doc_id').schema.toDDL()}, {_DOCUMENT_SCHEMA}"
        return (
            index.drop("file")
            .join(shards, "shard")
            .withColumn("start", F.col("before") + F.col("start"))
            .repartitionByRange(n_tasks, "start")
            .sortWithinPartitions("start")
            .mapInArrow(lambda batches: self._read_frames(batches), schema)
        )

    def _read_frames(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Read and decompress frames, coalescing contiguous frames in a file into a single read."""
        (filesystem, path), header = _resolve_filesystem(self.folder), self._header
        decompressor = zstandard.ZstdDecompressor(**self._zstd_options())
        for batch in batches:
            gaps = (
                batch["offset"].to_numpy()
                - words.sizes_to_offsets(batch["n_bytes"].to_numpy())[:-1]
            )
            slice_ids = words.assign_slice_ids(batch["n_tokens"], _IDS_PER_READ)
            for rows in (
                batch[run]
                for run in words.find_runs(batch["shard"].to_numpy(), gaps, slice_ids)
            ):
                filename = rows["file"][0].as_py()
                frame_offsets = words.sizes_to_offsets(rows["n_bytes"].to_numpy())
                with filesystem.open_input_file(f"{path}/frames/{filename}") as source:
                    if source.read_at(len(header), 0) != header:
                        raise ValueError(
                            f"{filename} was written with another dictionary"
                        )
                    data = source.read_at(
                        int(frame_offsets[-1]), rows["offset"][0].as_py()
                    )
                frames = words.as_list(
                    words.from_utf8_buffer(data, frame_offsets).view(pa.binary())
                )
                arrays = [
                    np.frombuffer(decompressor.decompress(frame), self.id_type)
                    for frame in frames
                ]
                values = np.concatenate(arrays).astype(np.int32)
                ids = pa.ListArray.from_arrays(
                    words.sizes_to_offsets(list(map(len, arrays))), values
                )
                index_columns = {
                    column: rows[column] for column in ("doc_id", "start", "n_bytes")
                }
                yield pa.record_batch(
                    {**index_columns, "ids": ids, "packed_ids": words.packed_ids(ids)}
                )


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    compression: CompressionSettings = CompressionSettings(),
) -> TokenStore:
    """Encode all documents into a new store, in ascending order of ``doc_id``.

    Null IDs sort first and ties are broken by text; duplicate rows are preserved. Null or empty text is encoded
    as just the end-of-document token. Empty input produces an empty store. Other columns are not stored.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string"))
    if folders.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    id_type = encoding.id_type()
    store = TokenStore(
        _to_absolute_path(folder),
        id_type,
        _train_dictionary(docs, encoding, id_type, compression),
    )
    filesystem, path = _resolve_filesystem(store.folder)
    filesystem.create_dir(f"{path}/frames")

    sorted_docs = docs.repartitionByRange(
        estimate_task_count(docs), "doc_id"
    ).sortWithinPartitions("doc_id", "text")
    schema = f"{docs.select('doc_id').schema.toDDL()}, {_INDEX_SCHEMA}"
    index = sorted_docs.mapInArrow(
        lambda batches: store.write_shard(batches, encoding, compression.level), schema
    )
    folders.write_parquet(index, f"{folder}/index")
    shard_totals = (
        spark.read.parquet(f"{folder}/index")
        .groupBy("shard", "file")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    token_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    folders.write_parquet(
        shard_totals.select("shard", "file", token_offset.alias("before")),
        f"{folder}/shards",
    )

    manifest = {
        "id_type": id_type,
        "end_id": encoding.end_id,
        "dictionary_sha256": store.dictionary_sha256,
    }
    for filename, content in (
        ("dictionary", store.dictionary),
        ("manifest.json", json.dumps(manifest).encode()),
    ):
        with filesystem.open_output_stream(f"{path}/{filename}") as out:
            out.write(content)
    return store
