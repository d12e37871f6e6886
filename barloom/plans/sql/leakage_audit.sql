-- How often the close rebuilt from the features is the row's own, or the next.
-- uses: forecast_rows
SELECT
    symbol,
    count(*) AS n_rows,
    count(*) FILTER (abs(rebuilt - close) <= 1e-6) AS same_row_hits,
    count(*) FILTER (abs(rebuilt - label) <= 1e-6) AS next_row_hits,
    sqrt(avg((rebuilt - label) ^ 2)) AS next_row_rmse
FROM (SELECT *, 5 * ma5 - close_lag_1 - close_lag_2 - close_lag_3 - close_lag_4 AS rebuilt FROM forecast_rows)
GROUP BY ALL
