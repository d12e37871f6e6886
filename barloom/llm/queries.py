"""Jobs that run the text operators on a directory of tables, each returning one flat row per document or page.

The tables are ``documents`` (doc_id, text, source), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic)
and ``pages`` (page_id, url). Vocabulary files are loaded from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import byte_bpe, urls
from barloom.llm.decontamination import find_contamination
from barloom.llm.jaccard import group_near_duplicates
from barloom.llm.license_templates import UNKNOWN
from barloom.llm.licenses import scan_licenses, train_license_model
from barloom.llm.line_chunks import remove_repeated_chunks
from barloom.llm.quality import apply_quality_rules
from barloom.llm.shingles import Similarity
from barloom.llm.token_store import Encoding, TokenStore, write_token_store
from barloom.llm.toxic_labels import train_on_documents
from barloom.llm.toxicity import score_toxicity
from barloom.llm.word_pieces import Vocabulary, count_word_pieces
from barloom.sources import folders

URL_RULES = (
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Give tokenizer_dir, or set TOKENIZER_DIR, to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Ranks:
    return byte_bpe.Ranks.load(
        _get_vocabulary_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    )


def token_store_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write token IDs to a compressed store, read them back, and return per-document sizes and checksums."""
    folder = folders.resolve_output_folder(spark, out_dir, "token_store")
    encoding = Encoding.load(
        _get_vocabulary_path(tokenizer_dir, "word_bpe_49k.json"), end_id, by_word=True
    )
    write_token_store(read_table(spark, data_dir, "documents"), folder, encoding)
    store = TokenStore.open(folder)
    return store.read(spark).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        F.crc32("packed_ids").alias("ids_crc32"),
        F.col("n_bytes").alias("compressed_bytes"),
        F.lit(store.dictionary_sha256).alias("dictionary_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count each document's words that overlap with benchmark items, and hash the matched item IDs."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed license families and its highest-probability confirmed notice."""
    confirmed_notices = F.filter("notices", lambda notice: notice["confirmed"])
    scored_notices = F.transform(
        confirmed_notices,
        lambda notice: F.struct(notice["probability"], notice.alias("notice")),
    )
    return (
        scan_licenses(read_table(spark, data_dir, "documents"), train_license_model())
        .withColumn("surest", F.array_max(scored_notices)["notice"])
        .select(
            "doc_id",
            F.coalesce("surest.family", F.lit(UNKNOWN)).alias("license"),
            "surest.probability",
            "surest.similarity",
            F.col("surest.start").alias("first_offset"),
            F.col("surest.end").alias("end_offset"),
            F.array_join("licenses", ",").alias("licenses"),
            "n_paragraphs",
            (F.size("notices") - F.size(confirmed_notices))
            .cast("long")
            .alias("n_unconfirmed"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that appear earlier in the corpus."""
    docs = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return docs.select(
        "doc_id", "n_removed_chunks", "n_removed_lines", "emptied", "text"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words and tokens using greedy word-piece tokenization."""
    vocabulary = Vocabulary.load(
        _get_vocabulary_path(tokenizer_dir, "piece_bpe_32k.model")
    )
    token_counts = count_word_pieces(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token IDs and the decoded bytes."""
    vocabulary = load_multilingual_vocabulary(tokenizer_dir)
    return byte_bpe.encode(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(vocabulary.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, source-level boilerplate removal counts and quality flags."""
    return apply_quality_rules(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Assign each document to a near-duplicate group, identified by the group's smallest document ID."""
    grouped_docs = group_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(words, threshold)
    )
    return grouped_docs.select("doc_id", "n_shingles", "component_id", "n_members")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on the rule-labelled URLs."""
    pages = read_table(spark, data_dir, "pages")
    model = urls.train_url_model(urls.label_by_rules(pages, URL_RULES))
    classified_pages = urls.classify_urls(pages, URL_RULES, model)
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document and list its toxic span offsets. A third of the labels is held out from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    offsets = F.transform(
        "spans", lambda span: F.concat_ws("-", span["start"], span["end"])
    )
    return score_toxicity(
        docs, train_on_documents(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
        F.size("spans").cast("long").alias("n_spans"),
        F.array_join(offsets, ",").alias("offsets"),
    )


_JOBS = (
    quality_verdicts,
    deduplicated_lines,
    near_duplicate_groups,
    benchmark_contamination,
    document_licenses,
    url_verdicts,
    toxicity_scores,
    word_piece_counts,
    byte_bpe_round_trip,
    token_store_round_trip,
)

JOBS = {job.__name__: job for job in _JOBS}
