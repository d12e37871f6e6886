-- Each feature row predicted by its symbol's linear model.
-- uses: split_features
SELECT symbol, pos, ts, close AS actual, intercept + list_dot_product(weights, features) AS predicted
FROM split_features JOIN linear_models USING (symbol)
