-- The bars that have all five values and all indicators.
-- uses: numbered_bars, moving_averages, relative_strength_index, lag_features, rolling_volatility, price_momentum
SELECT *
FROM (
    SELECT
        symbol, pos, bar.ts, open, high, low, bar.close, volume, ma5, ma20, rsi,
        close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5, volatility, momentum
    FROM numbered_bars AS bar
    JOIN moving_averages USING (symbol, pos)
    JOIN relative_strength_index USING (symbol, pos)
    JOIN lag_features USING (symbol, pos)
    JOIN rolling_volatility USING (symbol, pos)
    JOIN price_momentum USING (symbol, pos)
)
WHERE COLUMNS(*) IS NOT NULL
