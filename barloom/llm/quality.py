"""Quality rules based on text statistics and per-host boilerplate line detection.

Only built-in DataFrame functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.frames import (
    document_key,
    bind_once,
    lookup,
    save,
    get_temp_column_name,
    expand_struct,
    remove_lines,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_WINDOW_SIZE = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document quality checks and boilerplate detection.

    A document needs at least ``min_words`` words, with at most ``max_repeat_percent`` in repeated windows.
    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's documents
    and in more than ``max_line_share`` of them. Regardless of host size, a line that appears in more than
    ``max_line_documents_on_any_host`` of its documents is also boilerplate. A document that loses more than
    ``max_removed_percent`` of its words to boilerplate removal is flagged as ``depleted``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.002
    max_removed_percent: int = 50
    max_line_documents_on_any_host: int = 200


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_words_in_repeated_windows(words: Column) -> Column:
    def count_covered_words(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, index - 1)["window"],
                F.get(sorted_entries, index + 1)["window"],
            )

        starts = F.filter(sorted_entries, is_duplicate)["start"]
        return F.size(
            F.array_distinct(
                F.flatten(
                    F.transform(
                        starts,
                        lambda start: F.sequence(start, start + _WINDOW_SIZE - 1),
                    )
                )
            )
        )

    def count_repeated_words(windows: Column) -> Column:
        entries = F.transform(
            windows,
            lambda window, start: F.struct(
                window.alias("window"), start.alias("start")
            ),
        )
        return F.when(_count_duplicates(windows) == 0, 0).otherwise(
            bind_once(F.sort_array(entries), count_covered_words)
        )

    starts = F.sequence(F.lit(1), F.size(words) - _WINDOW_SIZE + 1)
    windows = F.transform(
        starts, lambda start: F.array_join(F.slice(words, start, _WINDOW_SIZE), " ")
    )
    return F.when(
        F.size(words) > _WINDOW_SIZE, bind_once(windows, count_repeated_words)
    ).otherwise(0)


def add_text_stats(docs: DataFrame) -> DataFrame:
    """Add five count columns, all 0 for null text. Words are split on ASCII whitespace.

    - ``n_words``: total words.
    - ``word_chars``: code points in words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a three-word window that occurs more than once in the text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def compute_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
                _count_duplicates,
            ),
            "n_repeat_words": _count_words_in_repeated_windows(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    # Explode a single-element array so the optimizer does not inline the whole expression into downstream filters.
    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return expand_struct(docs, F.explode(F.transform(F.array(words), compute_stats)))


def _host_document_key(host_col: str) -> Column:
    return F.struct(F.xxhash64(host_col).alias("host"), document_key().alias("key"))


def _hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one narrow row per non-blank line, hashed after normalizing case, whitespace and numbers."""
    normalized_line = F.trim(
        F.regexp_replace("line", _IRREGULAR_WHITESPACE_PATTERN, " ")
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    return (
        docs.select(
            _host_document_key(host_col).alias("document"),
            F.posexplode(F.split("text", "\n")).alias("number", "line"),
        )
        .filter(F.col("line").rlike(_WORD_PATTERN))
        .withColumn("line", F.regexp_replace(F.lower(normalized_line), "[0-9]+", "0"))
        .select(
            "document",
            "number",
            F.xxhash64("line").alias("hash"),
            (n_spaces + 1).alias("n_words"),
        )
    )


def _find_boilerplate(lines: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the boilerplate line ``numbers`` and their total ``n_words`` for each affected document."""
    host = F.col("document.host").alias("host")
    line_key = F.struct(host, "hash")
    n_documents = F.count_distinct("document.key.content").alias("n_documents")
    n_rows = F.count("*").alias("n_rows")
    host_counts = save(lines.groupBy(host).agg(n_documents, n_rows))
    min_threshold = min(
        thresholds.max_line_documents, thresholds.max_line_documents_on_any_host
    )
    line_counts = (
        lines.groupBy(host, "hash")
        .agg(n_documents, n_rows)
        .filter(F.col("n_rows") > min_threshold)
    )
    scaled_threshold = F.greatest(
        F.lit(thresholds.max_line_documents),
        thresholds.max_line_share * F.col("whole.n_documents"),
    )
    host_threshold = F.least(
        scaled_threshold, F.lit(thresholds.max_line_documents_on_any_host)
    )
    frequent_lines = save(
        lookup(
            line_counts, F.col("host"), host_counts, "whole", weight="n_rows"
        ).select(
            F.struct("host", "hash").alias("line"),
            "n_rows",
            (F.col("n_documents") > host_threshold).alias("too_common"),
        )
    )
    n_words = F.aggregate(
        "found.n_words", F.lit(0).cast("long"), lambda total, n: total + n
    )
    return save(
        lookup(lines, line_key, frequent_lines, "common", weight="n_rows", hashed=True)
        .filter("common.too_common")
        .groupBy("document")
        .agg(F.collect_set(F.struct("number", "n_words")).alias("found"))
        .select(
            "document", F.col("found.number").alias("numbers"), n_words.alias("n_words")
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Add quality flags to each document and remove its host's boilerplate lines from ``text``.

    Adds the :func:`add_text_stats` counts for the original text, ``base_failed`` (too short or too
    repetitive), ``n_removed_lines``, ``n_removed_words``, ``depleted`` and ``kept`` (neither flag is set).

    Documents with identical text count once towards a line's frequency, so duplicate documents or rows do not
    turn a page into boilerplate. A frequency equal to a threshold passes. Null hosts are treated as one host.
    Null and empty texts are left unchanged and fail as too short; blank lines are never removed.
    Empty input returns no rows, and input columns with the same name as an output column are overwritten.
    """
    removed_col = get_temp_column_name(docs, "_removed")
    boilerplate = _find_boilerplate(save(_hash_lines(docs, host_col)), thresholds)
    line_numbers = F.col(removed_col)["numbers"]
    n_words = F.col("n_words")
    n_removed_words = F.coalesce(F.col(removed_col)["n_words"], F.lit(0))
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    exceeds_removal_limit = (
        100 * n_removed_words > thresholds.max_removed_percent * n_words
    )
    output_columns = {
        "text": remove_lines(F.col("text"), line_numbers),
        "base_failed": base_failed,
        "n_removed_lines": F.coalesce(F.array_size(line_numbers), F.lit(0)).cast(
            "long"
        ),
        "n_removed_words": n_removed_words,
        "depleted": exceeds_removal_limit,
        "kept": ~base_failed & ~exceeds_removal_limit,
    }
    annotated_docs = lookup(
        add_text_stats(docs),
        _host_document_key(host_col),
        boilerplate,
        removed_col,
        hashed=True,
    )
    return annotated_docs.withColumns(output_columns).drop(removed_col)
