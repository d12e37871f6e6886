-- Every raw row accounted for.
-- uses: typed_raw_bars, clean_bars
WITH arrived AS (
    SELECT
        symbol,
        count(*) AS rows_in,
        count(*) FILTER (ts IS NULL) AS bad_date_rows,
        count(ts) FILTER (open + high + low + close + volume IS NULL) AS bad_value_rows
    FROM typed_raw_bars
    GROUP BY ALL
), kept AS (
    SELECT
        symbol, count(*) AS n_kept, count(DISTINCT ts) FILTER (on_date > 1) AS n_conflicts,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, count(*) OVER (PARTITION BY symbol, ts) AS on_date FROM clean_bars)
    GROUP BY ALL
)
SELECT
    arrived.*,
    rows_in - bad_date_rows - bad_value_rows - coalesce(n_kept, 0) AS duplicate_rows,
    coalesce(n_kept, 0) AS rows_out, coalesce(n_conflicts, 0) AS conflict_dates, first_ts, last_ts
FROM arrived LEFT JOIN kept USING (symbol)
