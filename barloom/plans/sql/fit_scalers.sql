-- Each symbol's range of every feature and of the close.
-- uses: feature_values
SELECT symbol, column_name, min(amount) AS min_value, max(amount) AS max_value, count(*) AS n_rows
FROM feature_values
GROUP BY ALL
