-- The fractional change of the close over five rows.
-- uses: lag_features
SELECT symbol, pos, ts, close / nullif(close_lag_5, 0) - 1 AS momentum FROM lag_features
