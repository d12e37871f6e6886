-- The distinct stored bars with their copies and variants.
SELECT
    symbol, ts,
    row_number() OVER (PARTITION BY symbol, ts ORDER BY open, high, low, close, volume) AS variant_no,
    open, high, low, close, volume, copies, count(*) OVER (PARTITION BY symbol, ts) AS n_variants, first_loaded_at
FROM (
    SELECT
        symbol,
        ts,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(volume) THEN volume END AS volume,
        count(*) AS copies,
        min(loaded_at) AS first_loaded_at
    FROM price_bars
    GROUP BY ALL
)
