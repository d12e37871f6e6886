-- The feature table after all bars have arrived.
-- uses: feature_table
SELECT * FROM feature_table
