-- The values outside their saved ranges.
-- uses: feature_values
SELECT
    symbol, column_name,
    count(*) AS n_rows,
    count(*) FILTER (is_below) AS n_below,
    count(*) FILTER (is_above) AS n_above,
    max(ts) FILTER (is_below OR is_above) AS last_outside_ts
FROM (
    SELECT
        symbol, column_name, ts,
        amount < list_append(feature_min, target_min)[column_no] - 1e-7 AS is_below,
        amount > list_append(feature_max, target_max)[column_no] + 1e-7 AS is_above
    FROM feature_values JOIN saved_scalers USING (symbol)
)
GROUP BY ALL
