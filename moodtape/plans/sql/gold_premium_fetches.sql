-- uses: runs, gold_daily_decode, market_close_scan, fx_table_extract
-- uses: spot_page_extract, quote_fallback
WITH local_days AS MATERIALIZED (
    SELECT board_id, run_id, date, price AS local_price
    FROM boards JOIN gold_daily_decode ON series_id = local_gold_id
),
foreign_days AS MATERIALIZED (
    SELECT board_id, run_id, date, close_price AS foreign_price
    FROM boards JOIN market_close_scan ON series_id = gold_id
),
rate_days AS MATERIALIZED (
    SELECT board_id, run_id, date, arg_max(rate, (payload_id, position)) AS fx_rate
    FROM boards JOIN fx_table_extract ON series_id = fx_id
    GROUP BY ALL
),
local_quotes AS MATERIALIZED (
    SELECT board_id, run_id, fx_id AS series_id, price AS local_quote
    FROM boards JOIN spot_page_extract s ON s.series_id = local_gold_id AND feed = 'gold_spot'
),
foreign_quotes AS (
    SELECT board_id, run_id, arg_max_null(foreign_price, date) AS foreign_quote
    FROM foreign_days
    GROUP BY ALL
)
SELECT board_id, run_id, run_mode, date, local_price, foreign_price, fx_rate,
       round_even((local_price / nullif(foreign_price / 31.1035 * fx_rate, 0) - 1) * 100 * 100, 0)
           / 100 + 0 AS premium_percent
FROM local_days
JOIN foreign_days USING (board_id, run_id, date)
JOIN rate_days USING (board_id, run_id, date)
JOIN runs USING (run_id)
WHERE run_mode = 'full'
UNION ALL
SELECT board_id, run_id, run_mode, run_day, local_quote, foreign_quote, fx_rate,
       printf('%.2f', (local_quote / (foreign_quote / 31.1035 * fx_rate) - 1) * 100)::DOUBLE + 0
FROM local_quotes
JOIN foreign_quotes USING (board_id, run_id)
JOIN quote_fallback USING (series_id, run_id)
JOIN runs USING (run_id)
WHERE foreign_quote <> 0 AND fx_rate <> 0
