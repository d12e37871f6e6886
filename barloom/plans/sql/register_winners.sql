-- The registry after every winner has been filed.
-- uses: select_best_model
SELECT symbol, model_type, model_version, run_id, artifact_path, false AS is_new FROM model_registry
UNION ALL
SELECT
    symbol, model_type,
    coalesce(last_version, 0) + row_number() OVER (PARTITION BY symbol, model_type ORDER BY started_at, run_id),
    run_id, model_type || '_model', true
FROM select_best_model
LEFT JOIN (SELECT symbol, model_type, max(model_version) AS last_version FROM model_registry GROUP BY ALL)
    USING (symbol, model_type)
WHERE run_id NOT IN (SELECT run_id FROM model_registry)
