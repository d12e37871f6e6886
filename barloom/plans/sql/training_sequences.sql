-- Each sample's five earlier feature rows of the same split, scaled over the whole series.
-- uses: split_features, feature_values
WITH limits AS (
    SELECT symbol, list(low ORDER BY column_no) AS lows, list(high ORDER BY column_no) AS highs
    FROM (SELECT symbol, column_no, min(amount) AS low, max(amount) AS high FROM feature_values GROUP BY ALL)
    GROUP BY ALL
), scaled_rows AS (
    SELECT symbol, pos, feature_no, split, [
        (list_append(features, close)[i] - lows[i]) / if(highs[i] - lows[i] < 1e-9, 1, highs[i] - lows[i])
        FOR i IN range(1, 16)
    ] AS scaled
    FROM split_features JOIN limits USING (symbol)
)
SELECT
    own.symbol, own.pos, own.step, own.split, earlier.pos AS step_pos, own.scaled[15] AS label,
    earlier.scaled[1] AS open,
    earlier.scaled[2] AS high,
    earlier.scaled[3] AS low,
    earlier.scaled[4] AS volume,
    earlier.scaled[5] AS ma5,
    earlier.scaled[6] AS ma20,
    earlier.scaled[7] AS rsi,
    earlier.scaled[8] AS close_lag_1,
    earlier.scaled[9] AS close_lag_2,
    earlier.scaled[10] AS close_lag_3,
    earlier.scaled[11] AS close_lag_4,
    earlier.scaled[12] AS close_lag_5,
    earlier.scaled[13] AS volatility,
    earlier.scaled[14] AS momentum
FROM (SELECT *, unnest(range(1, 6)) AS step FROM scaled_rows) AS own
JOIN scaled_rows AS earlier
    ON earlier.symbol = own.symbol AND earlier.split = own.split AND earlier.feature_no = own.feature_no + own.step - 6
QUALIFY count(*) OVER (PARTITION BY own.symbol, own.pos) = 5
