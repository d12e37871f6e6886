-- The distinct valid raw bars, numbered.
-- uses: typed_raw_bars
SELECT
    symbol,
    row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS pos,
    ts, open, high, low, close, volume
FROM (SELECT DISTINCT symbol, ts, open, high, low, close, volume FROM typed_raw_bars)
WHERE COLUMNS(*) IS NOT NULL
