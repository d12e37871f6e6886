-- The current predictions, as their export reads back.
-- uses: current_predictions
SELECT model_type, symbol, ts, actual, predicted FROM current_predictions
