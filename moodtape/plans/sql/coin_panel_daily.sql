-- uses: coin_fetches
WITH applied AS (
    SELECT *,
           coalesce(max(run_id) FILTER (run_mode = 'full') OVER board,
                    min(run_id) OVER board) AS base
    FROM coin_fetches
    WHERE run_mode IN ('full', 'daily')
    WINDOW board AS (PARTITION BY board_id)
)
SELECT board_id, date, crypto_sentiment, bitcoin, ethereum, solana, ripple
FROM applied
WHERE run_id = base OR (run_id > base AND date = run_day)
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id, date)
