-- The last ten predictions of each symbol and model type.
-- uses: measurable_predictions
SELECT
    symbol, model_type,
    row_number() OVER (PARTITION BY symbol, model_type ORDER BY ts DESC, actual DESC, predicted DESC) AS recency,
    ts, actual, predicted
FROM measurable_predictions
QUALIFY recency <= 10
