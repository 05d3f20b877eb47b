-- uses: coin_premium_fetches
SELECT board_id, date, local_price, foreign_price, fx_rate, premium_percent
FROM coin_premium_fetches
WHERE run_mode = 'full'
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id)
