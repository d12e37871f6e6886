-- The valid bars of each symbol's newest snapshot, numbered.
-- uses: valid_quote_bars, newest_fetches
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS pos,
    ts, open, high, low, close, volume, fetch_id
FROM (SELECT DISTINCT * FROM valid_quote_bars SEMI JOIN newest_fetches USING (fetch_id))
