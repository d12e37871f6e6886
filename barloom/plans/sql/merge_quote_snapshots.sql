-- The stored bars after the newest quoted bars have been upserted.
-- uses: newest_quote_bars
WITH accepted AS (
    SELECT
        quoted.symbol, CAST(quoted.ts AS TIMESTAMP) AS ts,
        quoted.open, quoted.high, quoted.low, quoted.close, quoted.volume, fetched_at AS loaded_at,
        if(count(bar.symbol) = 0, 'inserted', 'replaced') AS outcome
    FROM newest_quote_bars AS quoted LEFT JOIN price_bars AS bar ON bar.symbol = quoted.symbol AND bar.ts = quoted.ts
    GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
    HAVING count(*) FILTER (bar.loaded_at > fetched_at) = 0
)
SELECT * FROM accepted
UNION ALL
-- DuckDB would answer isnan from the Parquet statistics, which leave NaN out.
SELECT
    symbol, ts,
    if(CAST(open AS VARCHAR) = 'nan', NULL, open),
    if(CAST(high AS VARCHAR) = 'nan', NULL, high),
    if(CAST(low AS VARCHAR) = 'nan', NULL, low),
    if(CAST(close AS VARCHAR) = 'nan', NULL, close),
    if(CAST(volume AS VARCHAR) = 'nan', NULL, volume),
    loaded_at, 'kept'
FROM price_bars ANTI JOIN accepted USING (symbol, ts)
