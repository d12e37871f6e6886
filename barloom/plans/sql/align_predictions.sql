-- Each current prediction beside today's close.
-- uses: current_predictions, known_closes
SELECT
    symbol, model_type, ts, actual, predicted, bar_close,
    CASE
        WHEN bar_close IS NULL THEN 'no_bar'
        WHEN actual IS NULL THEN 'filled'
        WHEN actual = bar_close THEN 'same'
        ELSE 'revised'
    END AS outcome,
    bar_close - predicted AS residual
FROM current_predictions LEFT JOIN known_closes USING (symbol, ts)
