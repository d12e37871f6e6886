-- The raw bars that cleaning rejects, and why.
-- uses: typed_raw_bars
SELECT
    symbol, cells[1] AS bar_date,
    cells[2] AS open, cells[3] AS high, cells[4] AS low, cells[5] AS close, cells[6] AS volume, landed_at,
    ['bar_date', 'open', 'high', 'low', 'close', 'volume'][list_position(bad, true)] AS bad_column,
    if(coalesce(trim(cells[list_position(bad, true)], ' '), '') = '', 'blank', 'malformed') AS reason,
    len([each FOR each IN bad IF each]) AS n_bad
FROM (
    SELECT *, [ts IS NULL, open IS NULL, high IS NULL, low IS NULL, close IS NULL, volume IS NULL] AS bad
    FROM typed_raw_bars
)
WHERE list_contains(bad, true)
