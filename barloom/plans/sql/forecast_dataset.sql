-- Forecast rows scaled by the ranges of their symbol's train rows.
-- uses: forecast_rows
WITH train_values AS (
    SELECT symbol, unnest(range(1, 15)) AS column_no, unnest(features) AS amount
    FROM forecast_rows
    WHERE split = 'train'
), limits AS (
    SELECT symbol, list(low ORDER BY column_no) AS lows, list(high ORDER BY column_no) AS highs
    FROM (SELECT symbol, column_no, min(amount) AS low, max(amount) AS high FROM train_values GROUP BY ALL)
    GROUP BY ALL
)
SELECT
    symbol, pos, ts, split,
    scaled[1] AS open,
    scaled[2] AS high,
    scaled[3] AS low,
    scaled[4] AS volume,
    scaled[5] AS ma5,
    scaled[6] AS ma20,
    scaled[7] AS rsi,
    scaled[8] AS close_lag_1,
    scaled[9] AS close_lag_2,
    scaled[10] AS close_lag_3,
    scaled[11] AS close_lag_4,
    scaled[12] AS close_lag_5,
    scaled[13] AS volatility,
    scaled[14] AS momentum,
    label
FROM (
    SELECT *, [
        (features[i] - lows[i]) / if(highs[i] - lows[i] < 1e-9, 1, highs[i] - lows[i]) FOR i IN range(1, 15)
    ] AS scaled
    FROM forecast_rows JOIN limits USING (symbol)
)
