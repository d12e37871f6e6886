-- The text bars of each symbol's newest snapshot.
-- uses: flatten_quotes, newest_fetches
SELECT symbol, bar_date, open, high, low, close, volume FROM flatten_quotes SEMI JOIN newest_fetches USING (fetch_id)
