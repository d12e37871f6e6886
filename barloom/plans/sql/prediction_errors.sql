-- The errors of each symbol and model type.
-- uses: measurable_predictions
SELECT
    symbol, model_type,
    count(*) AS n_rows,
    avg((actual - predicted) ^ 2) AS mse,
    sqrt(avg((actual - predicted) ^ 2)) AS rmse,
    avg(abs(actual - predicted)) AS mae,
    CASE
        WHEN count(*) < 2 THEN NULL
        WHEN count(DISTINCT actual) = 1
            THEN CAST(bool_and(actual = predicted) AS DOUBLE)
        ELSE 1 - avg((actual - predicted) ^ 2) / var_pop(actual)
    END AS r2
FROM measurable_predictions
GROUP BY ALL
