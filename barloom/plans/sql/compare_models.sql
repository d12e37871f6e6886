-- Each session's lowest test errors by model type.
SELECT
    *,
    CASE least(linear_rmse, forest_rmse, lstm_rmse_price)
        WHEN linear_rmse THEN 'linear_regression'
        WHEN forest_rmse THEN 'random_forest'
        WHEN lstm_rmse_price THEN 'lstm'
    END AS best_in_price
FROM (
    SELECT
        session_id, symbol,
        count(*) AS n_runs,
        min(test_rmse) FILTER (model_type = 'linear_regression' AND isfinite(test_rmse)) AS linear_rmse,
        min(test_rmse) FILTER (model_type = 'random_forest' AND isfinite(test_rmse)) AS forest_rmse,
        min(test_rmse) FILTER (model_type = 'lstm' AND isfinite(test_rmse)) AS lstm_rmse,
        min(in_price) FILTER (model_type = 'lstm' AND isfinite(in_price)) AS lstm_rmse_price
    FROM (SELECT *, test_rmse * if(target_range = 0, 1, target_range) AS in_price FROM training_runs)
    GROUP BY ALL
)
