-- uses: coin_fetches
SELECT board_id, date, crypto_sentiment, bitcoin, ethereum, solana, ripple
FROM coin_fetches
WHERE run_mode = 'full'
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id)
