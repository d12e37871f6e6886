-- Each symbol's last ten linear predictions after all bars have arrived.
-- uses: score_linear
SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY pos DESC) AS recency, ts, actual, predicted
FROM score_linear
QUALIFY recency <= 10
