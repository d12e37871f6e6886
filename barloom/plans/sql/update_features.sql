-- The feature rows that read a bar of the last load day.
-- uses: feature_table
WITH marked AS (
    SELECT *, CAST(loaded_at AS DATE) = (SELECT CAST(max(loaded_at) AS DATE) FROM price_bars) AS is_new_bar
    FROM price_bars
), placed AS (
    SELECT symbol, is_new_bar, row_number() OVER (PARTITION BY symbol ORDER BY
        ts,
        CASE WHEN isfinite(open) THEN open END,
        CASE WHEN isfinite(high) THEN high END,
        CASE WHEN isfinite(low) THEN low END,
        CASE WHEN isfinite(close) THEN close END,
        CASE WHEN isfinite(volume) THEN volume END,
        is_new_bar
    ) AS pos
    FROM marked
), affected AS (
    SELECT * FROM placed QUALIFY bool_or(is_new_bar) OVER (PARTITION BY symbol ORDER BY pos ROWS 19 PRECEDING)
)
SELECT feature_table.*, is_new_bar FROM feature_table JOIN affected USING (symbol, pos)
