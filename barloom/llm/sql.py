"""DuckDB reference queries for cross-checking the text jobs on small datasets."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
), split AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE item_id IS NOT NULL AND len(words) > 0
), windows AS (
    SELECT doc_id, item_id, width, unnest(range(1, len(words) - width + 2)) AS first,
        unnest([array_to_string(words[n:n + width - 1], ' ') FOR n IN range(1, len(words) - width + 2)]) AS passage
    FROM split, widths
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (
        SELECT doc.doc_id, item.item_id, unnest(range(doc.first, doc.first + doc.width)) AS word
        FROM windows doc
        JOIN windows item USING (passage)
        JOIN split whole ON whole.item_id = item.item_id AND item.width = least(len(whole.words), 10)
        WHERE doc.item_id IS NULL
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE item_id IS NULL
"""
