-- The time-ordered 80/20 split.
-- uses: split_features
SELECT symbol, pos, ts, feature_no, split, close AS label FROM split_features
