-- The 10-row sample standard deviation of the close.
-- uses: numbered_bars
SELECT symbol, pos, ts, CASE WHEN list_count(closes) = 10 THEN list_stddev_samp(closes) END AS volatility
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY pos ROWS 9 PRECEDING) AS closes FROM numbered_bars)
