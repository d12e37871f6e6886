-- The distinct rows of each model's latest scoring of a symbol.
SELECT DISTINCT
    symbol, model_type, ts,
    CASE WHEN isfinite(actual) THEN actual END AS actual,
    CASE WHEN isfinite(predicted) THEN predicted END AS predicted
FROM past_predictions
QUALIFY scored_at = max(scored_at) OVER (PARTITION BY symbol, model_type)
