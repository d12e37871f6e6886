"""End-to-end tests for the corpus pipeline, from documents to token IDs."""

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from barloom.llm import byte_bpe, queries
from tests.llm.corpus import (
    PASSTHROUGH_COLUMNS,
    EDGE_CASE_ROWS,
    collect_row_counts,
    make_documents,
    generate_text,
    add_constant_columns,
)


def write_tables(docs, data_dir):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = docs.sparkSession.createDataFrame(
        [(1, generate_text(50, 20))], "item_id bigint, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_applies_every_stage(spark, tmp_path, out_dir, tokenizer_dir):
    single_line = generate_text(40, 200, per_line=200)
    shared_passage = generate_text(41, 480)
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, f"{generate_text(doc_id, 60)}\nAccept our cookies", "site")
            for doc_id in range(20, 27)
        ),
        (30, shared_passage, "a"),
        (31, f"{generate_text(42, 120)}\n{shared_passage}", "b"),
        (40, single_line, "a"),
        (41, f"{single_line} and more", "b"),
        (50, f"{generate_text(43, 60)} {generate_text(50, 20)}", "a"),
    ]
    docs = add_constant_columns(
        make_documents(spark, rows),
        *PASSTHROUGH_COLUMNS,
        "kept",
        "emptied",
        "n_words",
        "contaminated",
    )
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    encoded = corpus_pipeline.run(spark, write_tables(docs, tmp_path), out_dir)

    stage_input, dropped_ids = docs, []
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = spark.read.parquet(f"{out_dir}/{name}")
        assert stage_output.dtypes == docs.dtypes
        assert stage_output.filter(
            "n_chars != length(text) OR contains(text, 'cookies') OR kept != 'mine'"
        ).isEmpty()
        dropped_ids.append(
            {
                doc_id
                for (doc_id,) in collect_row_counts(stage_input, "doc_id")
                - collect_row_counts(stage_output, "doc_id")
            }
        )
        stage_input = stage_output
    assert dropped_ids == [{1, 2, 3, 4, 8, -9, None}, {6}, {5, 41}, {50}]

    ranks = queries.load_multilingual_vocabulary(tokenizer_dir).ids
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    texts = collect_row_counts(stage_input, "doc_id", "text")
    expected = {
        (doc_id, tuple(encoding.encode(text)), True): 1 for doc_id, text in texts
    }
    assert collect_row_counts(encoded, "doc_id", "ids", "round_trip") == expected
    text_by_id = dict(list(texts))
    assert (
        text_by_id[30] == shared_passage
        and text_by_id[31].startswith(generate_text(42, 120))
        and len(text_by_id[31]) < len(shared_passage)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert not corpus_pipeline.run(
        spark, write_tables(make_documents(spark, []), tmp_path)
    ).collect()
