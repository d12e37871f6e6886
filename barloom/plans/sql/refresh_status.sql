-- Each symbol's failed fetches and the age of its last bar.
-- uses: validate_payloads, newest_fetches, daily_refresh
WITH tallies AS (
    SELECT
        symbol,
        count(*) AS n_fetches,
        count(*) FILTER (status <> 'ok') AS n_failed,
        max(success.fetched_at) AS last_success_at,
        count(*) FILTER (
            success.fetch_id IS NULL OR (attempt.fetched_at, attempt.fetch_id) > (success.fetched_at, success.fetch_id)
        ) AS failures_since
    FROM validate_payloads AS attempt LEFT JOIN newest_fetches AS success USING (symbol)
    GROUP BY symbol
)
SELECT *, max(last_bar_date) OVER () - last_bar_date AS days_behind
FROM tallies LEFT JOIN (SELECT symbol, max(ts) AS last_bar_date FROM daily_refresh GROUP BY ALL) USING (symbol)
