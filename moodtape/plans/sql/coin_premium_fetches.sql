-- uses: runs, local_candle_decode, kline_decode, market_close_scan
-- uses: spot_ticker_decode, quote_fallback
WITH local_days AS MATERIALIZED (
    SELECT board_id, run_id, date, price AS local_price
    FROM boards JOIN local_candle_decode ON series_id = local_coin_id
),
foreign_days AS MATERIALIZED (
    SELECT board_id, run_id, date, close_price AS foreign_price
    FROM boards JOIN kline_decode ON series_id = bitcoin_id
),
rate_days AS MATERIALIZED (
    SELECT board_id, run_id, date, close_price AS fx_rate
    FROM boards JOIN market_close_scan ON series_id = fx_id
),
quotes AS MATERIALIZED (
    SELECT board_id, run_id, fx_id AS series_id,
           max(price) FILTER (feed = 'local_ticker' AND t.series_id = local_coin_id) AS local_quote,
           max(price) FILTER (feed = 'foreign_ticker' AND t.series_id = bitcoin_id) AS foreign_quote
    FROM boards JOIN spot_ticker_decode t ON t.series_id IN (local_coin_id, bitcoin_id)
    GROUP BY ALL
)
SELECT board_id, run_id, run_mode, date, local_price, foreign_price, fx_rate,
       round_even((local_price / nullif(foreign_price * fx_rate, 0) - 1) * 100 * 100, 0) / 100 + 0
           AS premium_percent
FROM local_days
JOIN foreign_days USING (board_id, run_id, date)
JOIN rate_days USING (board_id, run_id, date)
JOIN runs USING (run_id)
WHERE run_mode = 'full'
UNION ALL
SELECT board_id, run_id, run_mode, run_day, local_quote,
       printf('%.2f', foreign_quote)::DOUBLE + 0, printf('%.2f', fx_rate)::DOUBLE + 0,
       printf('%.2f', (local_quote / (foreign_quote * fx_rate) - 1) * 100)::DOUBLE + 0
FROM quotes
JOIN quote_fallback USING (series_id, run_id)
JOIN runs USING (run_id)
WHERE local_quote IS NOT NULL AND foreign_quote <> 0 AND fx_rate <> 0
