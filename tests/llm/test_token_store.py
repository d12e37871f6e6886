"""Tests for the compressed token ID store."""

import zlib
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from barloom.llm import queries
from barloom.llm.token_store import Encoding, TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_numbered_documents,
    add_constant_columns,
)
from tests.support import read_table_rows


def expected_store_rows(tokenizer_path, rows):
    """Yield the document ID, start offset and token IDs for each row, in storage order."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    start = 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, start, ids
        start += len(ids)


def test_sample_corpus_round_trips(spark, sample_dir, tokenizer_dir, out_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = list(expected_store_rows(f"{tokenizer_dir}/word_bpe_49k.json", rows))
    actual = sorted(
        queries.token_store_round_trip(spark, sample_dir, f"file://{out_dir}").collect()
    )
    digests = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected
    ]
    assert [row[:4] for row in actual] == digests

    short_docs = [
        (row.compressed_bytes, ids)
        for row, (_, _, ids) in zip(actual, expected)
        if len(ids) < 300
    ]
    size_without_dictionary = sum(
        len(zstandard.compress(np.array(ids, "<u2").tobytes())) for _, ids in short_docs
    )
    assert sum(size for size, _ in short_docs) < 0.9 * size_without_dictionary

    store = TokenStore.open(out_dir)
    assert sorted(
        store.read(spark, [3, 4, 700]).select("doc_id", "start", "ids").collect()
    ) == [expected[doc_id] for doc_id in (3, 4, 700)]
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(store.dictionary)
    )
    compressed = b"".join(
        path.read_bytes() for path in sorted(Path(out_dir, "frames").iterdir())
    )
    decompressed = decompressor.stream_reader(
        compressed, read_across_frames=True
    ).read()
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token_id for _, _, ids in expected for token_id in ids
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_handles_edge_cases_and_column_name_collisions(
    spark, odd_docs, tokenizer_dir, out_dir, name, by_word
):
    path = f"{tokenizer_dir}/{name}"
    store = write_token_store(
        add_constant_columns(odd_docs, "ids", "start", "shard"),
        out_dir,
        Encoding.load(path, 2, by_word),
    )
    actual = (
        store.read(spark).orderBy("start").select("doc_id", "start", "ids").collect()
    )
    assert actual == list(
        expected_store_rows(path, [row[:2] for row in EDGE_CASE_ROWS])
    )


def test_writes_empty_input_and_rejects_existing_store(
    spark, odd_docs, tokenizer_dir, out_dir
):
    encoding = Encoding.load(f"{tokenizer_dir}/word_bpe_49k.json", 2)
    assert (
        not write_token_store(odd_docs.limit(0), out_dir, encoding)
        .read(spark)
        .collect()
    )
    with pytest.raises(FileExistsError):
        write_token_store(odd_docs, out_dir, encoding)


def test_handles_32_bit_ids_orphan_files_and_dictionary_mismatch(
    spark, tokenizer_dir, out_dir
):
    encoding = Encoding.load(f"{tokenizer_dir}/word_bpe_49k.json", 70_000)
    store = write_token_store(make_numbered_documents(spark, [""]), out_dir, encoding)
    # Simulate corruption: a partial file from a failed write attempt, then a replaced dictionary.
    Path(out_dir, "frames", "0000000-lost.zst").write_bytes(b"half a file")
    assert store.read(spark).first().ids == [70_000]
    with pytest.raises(PythonException, match="another dictionary"):
        TokenStore(store.folder, store.id_type, b"other bytes").read(spark).collect()
    Path(out_dir, "dictionary").write_bytes(b"other bytes")
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(out_dir)


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        Encoding.load(f"{tokenizer_dir}/byte_bpe_50k.json", 2, by_word=True).id_type()
