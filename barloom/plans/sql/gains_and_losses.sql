-- Each change in close, its gain and loss, and their 14-row means, added up from the oldest.
-- uses: numbered_bars
SELECT
    *,
    CASE WHEN pos >= 14 THEN list_sum(list(gain) OVER last_14) / 14 END AS avg_gain,
    CASE WHEN pos >= 14 THEN list_sum(list(loss) OVER last_14) / 14 END AS avg_loss
FROM (
    SELECT symbol, pos, ts, delta, greatest(delta, 0) AS gain, greatest(0 - delta, 0) AS loss
    FROM (SELECT *, close - lag(close) OVER (PARTITION BY symbol ORDER BY pos) AS delta FROM numbered_bars)
)
WINDOW last_14 AS (PARTITION BY symbol ORDER BY pos ROWS 13 PRECEDING)
