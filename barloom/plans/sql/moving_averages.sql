-- The 5-row and 20-row means of the close, added up from the oldest; a null makes the sum null.
-- uses: numbered_bars
SELECT
    symbol, pos, ts, close,
    CASE WHEN pos >= 5 THEN list_reduce(closes[-5:], lambda total, each: total + each) / 5 END AS ma5,
    CASE WHEN pos >= 20 THEN list_reduce(closes, lambda total, each: total + each) / 20 END AS ma20
FROM (SELECT *, list(close) OVER (PARTITION BY symbol ORDER BY pos ROWS 19 PRECEDING) AS closes FROM numbered_bars)
