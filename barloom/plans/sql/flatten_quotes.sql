-- One text bar per fetch and date; of repeated dates and fields the last counts.
-- uses: quote_fetches
WITH listed_days AS (
    SELECT
        fetch_id, symbol, fetched_at,
        unnest(json_keys(series)) AS bar_date,
        unnest(json_extract(series, '$.*')) AS fields,
        generate_subscripts(json_keys(series), 1) AS place
    FROM quote_fetches
), last_days AS (
    SELECT
        *,
        list_reverse([title[4:] FOR title IN json_keys(fields)]) AS titles,
        list_reverse(json_extract_string(fields, '$.*')) AS cells
    FROM listed_days
    QUALIFY place = max(place) OVER (PARTITION BY fetch_id, bar_date)
)
SELECT
    fetch_id, symbol, fetched_at, bar_date,
    nullif(cells[list_position(titles, 'open')], '') AS open,
    nullif(cells[list_position(titles, 'high')], '') AS high,
    nullif(cells[list_position(titles, 'low')], '') AS low,
    nullif(cells[list_position(titles, 'close')], '') AS close,
    nullif(cells[list_position(titles, 'volume')], '') AS volume
FROM last_days
