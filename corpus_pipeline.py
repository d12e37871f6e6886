"""Convert raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve their input columns, regardless of name. The first stage drops null and empty texts,
and the third drops duplicate rows; null ids and sources are allowed. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom.llm import byte_bpe
from barloom.llm.decontamination import drop_contaminated
from barloom.llm.frames import get_temp_column_name
from barloom.llm.jaccard import drop_near_duplicates
from barloom.llm.line_chunks import remove_repeated_chunks
from barloom.llm.quality import apply_quality_rules
from barloom.llm.queries import load_multilingual_vocabulary, read_table
from barloom.llm.shingles import Similarity
from barloom.sources import folders


def _pack_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """Select an operator's input columns, nesting the original row in a struct so outputs cannot overwrite it."""
    row_struct = F.struct("*").withField("text", F.lit(None).cast("string"))
    return docs.select("doc_id", "text", *columns, row_struct.alias("row"))


def _unpack_rows(packed_df: DataFrame) -> DataFrame:
    """Restore the original columns with the updated text, recomputing ``n_chars`` if present."""
    original_df = packed_df.select("row.*")
    text_col = get_temp_column_name(original_df, "_text")
    df = (
        packed_df.select("row.*", F.col("text").alias(text_col))
        .withColumn("text", F.col(text_col))
        .drop(text_col)
    )
    return (
        df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in df.columns
        else df
    )


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or lost too much text."""
    return _unpack_rows(apply_quality_rules(_pack_rows(docs, "source")).filter("kept"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate blocks of lines, keeping the first occurrence, and drop documents left empty."""
    return _unpack_rows(remove_repeated_chunks(_pack_rows(docs)).filter("NOT emptied"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return drop_near_duplicates(docs, Similarity(words=5, threshold=0.8))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids`` and ``n_tokens``, and flag whether decoding reproduces it."""
    vocab = load_multilingual_vocabulary()
    digest_col = get_temp_column_name(docs, "_digest")
    encoded_df = byte_bpe.encode(
        docs.withColumn(digest_col, F.sha2(F.coalesce("text", F.lit("")), 256)), vocab
    )
    round_trip = F.sha2(vocab.decode(F.col("ids")), 256) == F.col(digest_col)
    output_columns = {"n_tokens": F.size("ids").cast("long"), "round_trip": round_trip}
    return encoded_df.withColumns(output_columns).drop(digest_col, "packed_ids")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``. Each writes Parquet under ``out_dir`` for the next stage to read."""
    folder = folders.resolve_output_folder(spark, out_dir, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
