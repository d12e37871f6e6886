-- The feature rows with their split, and their features as a list.
-- uses: feature_table
SELECT
    *,
    row_number() OVER (PARTITION BY symbol ORDER BY pos) AS feature_no,
    if(5 * row_number() OVER (PARTITION BY symbol ORDER BY pos) <= 4 * count(*) OVER (PARTITION BY symbol),
        'train', 'test') AS split,
    [open, high, low, volume, ma5, ma20, rsi,
        close_lag_1, close_lag_2, close_lag_3, close_lag_4, close_lag_5, volatility, momentum] AS features
FROM feature_table
