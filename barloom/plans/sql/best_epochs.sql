-- The epoch that each LSTM run restored, and why it stopped.
SELECT
    *,
    CASE
        WHEN best_epoch IS NULL THEN 'diverged'
        WHEN last_epoch >= best_epoch + 10 THEN 'patience'
        WHEN last_epoch >= 50 THEN 'limit'
        ELSE 'interrupted'
    END AS stop_reason
FROM (
    SELECT
        run_id, symbol,
        CAST(max(epoch) AS BIGINT) AS last_epoch,
        CAST(first(epoch ORDER BY val_loss, epoch) FILTER (isfinite(val_loss)) AS BIGINT) AS best_epoch,
        min(val_loss) FILTER (isfinite(val_loss)) AS best_val_loss
    FROM (SELECT run_id, symbol, unnest(history, recursive := true) FROM training_runs WHERE model_type = 'lstm')
    WHERE epoch IS NOT NULL
    GROUP BY ALL
)
