-- uses: volatility_fetches
SELECT board_id, date, close_price
FROM volatility_fetches
WHERE run_mode = 'full'
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id)
