-- What each series yields for training and scoring.
-- uses: numbered_bars, split_features
SELECT
    *,
    greatest(n_train - 5, 0) AS n_train_sequences,
    greatest(n_test - 5, 0) AS n_test_sequences,
    greatest(n_features - 5, 0) AS n_scoring_sequences,
    n_train > 5 AND n_test > 5 AS trainable
FROM (
    SELECT
        symbol, count(*) AS n_bars, min(bar.ts) AS first_ts, max(bar.ts) AS last_ts,
        count(*) FILTER (bar.open + bar.high + bar.low + bar.close + bar.volume IS NULL) AS n_incomplete,
        count(split) AS n_features,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM numbered_bars AS bar LEFT JOIN split_features USING (symbol, pos)
    GROUP BY symbol
)
