-- Whether each requested symbol has a linear model.
SELECT *, if(model_loaded, 'healthy', 'unhealthy') AS health
FROM (
    SELECT
        symbol,
        count(DISTINCT request_id) AS n_requests,
        max(received_at) AS last_request_at,
        count(intercept) > 0 AS model_loaded
    FROM predict_requests LEFT JOIN linear_models USING (symbol)
    GROUP BY symbol
)
