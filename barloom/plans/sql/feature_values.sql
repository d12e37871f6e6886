-- One row per feature row and scaled column; the close is column 15.
-- uses: split_features
SELECT
    symbol, ts, split,
    unnest(range(1, 16)) AS column_no,
    unnest(['open', 'high', 'low', 'volume', 'ma5', 'ma20', 'rsi', 'close_lag_1', 'close_lag_2', 'close_lag_3',
        'close_lag_4', 'close_lag_5', 'volatility', 'momentum', 'close']) AS column_name,
    unnest(list_append(features, close)) AS amount
FROM split_features
