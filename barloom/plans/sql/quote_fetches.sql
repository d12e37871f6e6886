-- Each fetch once, with its series if it has one.
SELECT
    *,
    CASE WHEN json_type(document, '$."Time Series (Daily)"') = 'OBJECT'
        THEN json_extract(document, '$."Time Series (Daily)"') END AS series
FROM (
    SELECT fetch_id, symbol, fetched_at, body, if(json_valid(body), body, NULL) AS document, count(*) AS deliveries
    FROM quote_payloads
    GROUP BY ALL
)
