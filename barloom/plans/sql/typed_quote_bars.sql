-- Every quoted bar with its date and numbers where they are readable.
-- uses: flatten_quotes
SELECT
    fetch_id, symbol, fetched_at,
    CASE WHEN regexp_full_match(trim(bar_date, ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN TRY_CAST(bar_date AS DATE) END AS ts,
    numbers[1] AS open, numbers[2] AS high, numbers[3] AS low, numbers[4] AS close, numbers[5] AS volume
FROM (
    SELECT *, [
        CASE WHEN regexp_full_match(cell, '[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf|infinity)')
            THEN CAST(cell AS DOUBLE) + 0 END
        FOR cell IN [lower(trim(replace(raw, ',', ''), ' ')) FOR raw IN [open, high, low, close, volume]]
    ] AS numbers
    FROM flatten_quotes
)
