-- The quoted bars that differ from the previous fetch's.
-- uses: valid_quote_bars
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY fetched_at, fetch_id) AS place FROM valid_quote_bars
)
SELECT
    later.symbol, later.ts, later.fetch_id, earlier.fetch_id AS previous_fetch_id,
    concat_ws(
        ',',
        if(later.open <> earlier.open, 'open', NULL),
        if(later.high <> earlier.high, 'high', NULL),
        if(later.low <> earlier.low, 'low', NULL),
        if(later.close <> earlier.close, 'close', NULL),
        if(later.volume <> earlier.volume, 'volume', NULL)
    ) AS changed_fields,
    earlier.close AS old_close, later.close AS new_close, earlier.volume AS old_volume, later.volume AS new_volume
FROM placed AS later
JOIN placed AS earlier ON earlier.symbol = later.symbol AND earlier.ts = later.ts AND earlier.place = later.place - 1
WHERE changed_fields <> ''
