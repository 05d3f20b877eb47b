-- uses: stock_fetches
SELECT board_id, date, nasdaq, sp500, sentiment
FROM stock_fetches
WHERE run_mode = 'full'
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id)
