-- The 14-row relative strength index.
-- uses: gains_and_losses
SELECT symbol, pos, ts, 100 - 100 / (1 + avg_gain / if(avg_loss = 0, pow(2, -52), avg_loss)) AS rsi
FROM gains_and_losses
