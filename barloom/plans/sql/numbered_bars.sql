-- Every stored bar with its position in its series; NaN and infinities are null.
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts, open, high, low, close, volume) AS pos
FROM (
    SELECT
        symbol,
        ts,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        CASE WHEN isfinite(close) THEN close END AS close,
        CASE WHEN isfinite(volume) THEN volume END AS volume
    FROM price_bars
)
