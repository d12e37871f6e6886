-- Features and close scaled by the saved ranges.
-- uses: split_features
SELECT
    symbol, pos, ts,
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
    (close - target_min) / coalesce(nullif(target_max - target_min, 0), 1) AS close_scaled,
    close AS close_restored
FROM (
    SELECT *, [
        (features[i] - feature_min[i]) / coalesce(nullif(feature_max[i] - feature_min[i], 0), 1) FOR i IN range(1, 15)
    ] AS scaled
    FROM split_features JOIN saved_scalers USING (symbol)
)
