-- The ten most important features of each forest run.
SELECT
    run_id, row_number() OVER (PARTITION BY run_id ORDER BY importance DESC, feature) AS place,
    symbol, feature, importance
FROM (
    SELECT run_id, symbol, unnest(importances, recursive := true) FROM training_runs WHERE model_type = 'random_forest'
)
WHERE feature IS NOT NULL AND isfinite(importance)
QUALIFY place <= 10
