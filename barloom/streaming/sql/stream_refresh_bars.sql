-- The bar table after all payloads have arrived.
-- uses: newest_quote_bars
SELECT symbol, ts, open, high, low, close, volume, fetch_id FROM newest_quote_bars
