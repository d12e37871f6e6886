-- The current predictions that have both numbers.
-- uses: current_predictions
SELECT * FROM current_predictions WHERE actual IS NOT NULL AND predicted IS NOT NULL
