-- Per symbol and time, the finite close that was loaded last.
SELECT symbol, ts, close AS bar_close
FROM price_bars
WHERE isfinite(close)
QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY loaded_at DESC, close DESC) = 1
