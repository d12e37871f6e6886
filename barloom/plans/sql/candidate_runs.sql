-- The runs that can win, with the rank of their type.
SELECT *, list_position(['linear_regression', 'random_forest', 'lstm'], model_type) AS type_rank
FROM training_runs
WHERE isfinite(test_rmse) AND type_rank > 0
