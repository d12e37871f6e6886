-- The five previous closes.
-- uses: numbered_bars
SELECT
    symbol, pos, ts, close,
    lag(close, 1) OVER series AS close_lag_1,
    lag(close, 2) OVER series AS close_lag_2,
    lag(close, 3) OVER series AS close_lag_3,
    lag(close, 4) OVER series AS close_lag_4,
    lag(close, 5) OVER series AS close_lag_5
FROM numbered_bars
WINDOW series AS (PARTITION BY symbol ORDER BY pos)
