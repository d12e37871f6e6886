-- Per symbol and date, the valid bar of the latest fetch.
-- uses: valid_quote_bars
SELECT * FROM valid_quote_bars
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at DESC, fetch_id DESC) = 1
