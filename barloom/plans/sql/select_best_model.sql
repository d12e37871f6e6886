-- The winning run of each session.
-- uses: candidate_runs
SELECT
    session_id, symbol, run_id, model_type, started_at, test_rmse,
    count(*) OVER (PARTITION BY session_id, symbol) AS n_candidates
FROM candidate_runs
QUALIFY row_number() OVER (PARTITION BY session_id, symbol ORDER BY test_rmse, type_rank, started_at, run_id) = 1
