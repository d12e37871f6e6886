-- Each model type's monthly errors after all predictions have arrived.
SELECT
    model_type,
    CAST(date_trunc('month', ts) AS DATE) AS month_start,
    count(*) AS n_rows,
    avg((actual - predicted) ^ 2) AS mse,
    sqrt(avg((actual - predicted) ^ 2)) AS rmse,
    avg(abs(actual - predicted)) AS mae
FROM (SELECT DISTINCT * FROM past_predictions WHERE isfinite(actual) AND isfinite(predicted))
GROUP BY ALL
