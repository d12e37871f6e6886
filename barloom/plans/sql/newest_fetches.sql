-- Each symbol's latest fetch that brought a series.
-- uses: validate_payloads
SELECT symbol, fetch_id, fetched_at
FROM validate_payloads
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) = 1
