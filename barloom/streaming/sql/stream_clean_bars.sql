-- The clean table after all raw bars have arrived.
-- uses: clean_bars
SELECT * EXCLUDE (pos) FROM clean_bars
