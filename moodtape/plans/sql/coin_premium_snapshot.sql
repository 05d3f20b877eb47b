-- uses: coin_premium_fetches
WITH applied AS (
    SELECT *,
           coalesce(max(run_id) FILTER (run_mode = 'full') OVER board,
                    min(run_id) OVER board) AS base
    FROM coin_premium_fetches
    WHERE run_mode IN ('full', 'daily')
    WINDOW board AS (PARTITION BY board_id)
)
SELECT board_id, date, local_price, foreign_price, fx_rate, premium_percent
FROM applied
WHERE run_id >= base
QUALIFY run_id = max(run_id) OVER (PARTITION BY board_id, date)
