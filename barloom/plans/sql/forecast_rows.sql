-- The feature rows whose next bar has a close, which is their label, with their own split.
-- uses: split_features, numbered_bars
SELECT
    own.* EXCLUDE (feature_no, split),
    next_bar.close AS label,
    if(5 * row_number() OVER (PARTITION BY own.symbol ORDER BY own.pos) <= 4 * count(*) OVER (PARTITION BY own.symbol),
        'train', 'test') AS split
FROM split_features AS own
JOIN numbered_bars AS next_bar ON next_bar.symbol = own.symbol AND next_bar.pos = own.pos + 1
WHERE next_bar.close IS NOT NULL
