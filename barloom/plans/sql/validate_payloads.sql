-- The status of each fetch.
-- uses: quote_fetches
SELECT
    fetch_id, symbol, fetched_at,
    CASE
        WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
        WHEN series IS NULL THEN 'no_series'
        ELSE 'ok'
    END AS status,
    len(list_distinct(json_keys(series))) AS n_dates,
    deliveries
FROM quote_fetches
