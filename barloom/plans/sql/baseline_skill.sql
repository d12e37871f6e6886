-- Each model's error against that of repeating the previous close.
-- uses: measurable_predictions, known_closes
SELECT *, 1 - model_rmse / nullif(naive_rmse, 0) AS skill
FROM (
    SELECT
        prediction.symbol, model_type,
        count(*) AS n_rows,
        sqrt(avg((actual - predicted) ^ 2)) AS model_rmse,
        sqrt(avg((actual - bar_close) ^ 2)) AS naive_rmse
    FROM measurable_predictions AS prediction
    ASOF JOIN known_closes AS bar ON bar.symbol = prediction.symbol AND prediction.ts > bar.ts
    GROUP BY ALL
)
