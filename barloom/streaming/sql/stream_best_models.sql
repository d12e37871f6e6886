-- Each symbol's reigning model after all runs have arrived.
-- uses: candidate_runs, select_best_model
SELECT symbol, session_id, run_id, model_type, test_rmse, n_sessions
FROM (
    SELECT
        symbol,
        first(session_id ORDER BY started_at DESC, session_id DESC) AS session_id,
        count(DISTINCT session_id) AS n_sessions
    FROM candidate_runs
    GROUP BY symbol
)
JOIN select_best_model USING (symbol, session_id)
