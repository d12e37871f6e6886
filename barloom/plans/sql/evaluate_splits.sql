-- The five training metrics on the 80/20 split of each model's predictions.
-- uses: measurable_predictions
SELECT
    symbol, model_type,
    count(*) FILTER (is_train) AS n_train,
    count(*) FILTER (NOT is_train) AS n_test,
    sqrt(avg((actual - predicted) ^ 2) FILTER (is_train)) AS train_rmse,
    sqrt(avg((actual - predicted) ^ 2) FILTER (NOT is_train)) AS test_rmse,
    avg(abs(actual - predicted)) FILTER (is_train) AS train_mae,
    avg(abs(actual - predicted)) FILTER (NOT is_train) AS test_mae,
    CASE
        WHEN count(*) FILTER (NOT is_train) < 2 THEN NULL
        WHEN count(DISTINCT actual) FILTER (NOT is_train) = 1
            THEN CAST(bool_and(actual = predicted) FILTER (NOT is_train) AS DOUBLE)
        ELSE 1 - avg((actual - predicted) ^ 2) FILTER (NOT is_train) / var_pop(actual) FILTER (NOT is_train)
    END AS test_r2
FROM (
    SELECT
        *,
        5 * row_number() OVER (PARTITION BY symbol, model_type ORDER BY ts, actual, predicted)
            <= 4 * count(*) OVER (PARTITION BY symbol, model_type) AS is_train
    FROM measurable_predictions
)
GROUP BY ALL
