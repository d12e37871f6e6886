-- The quoted bars whose date and numbers are all readable.
-- uses: typed_quote_bars
SELECT * FROM typed_quote_bars WHERE COLUMNS(*) IS NOT NULL
