-- uses: runs
SELECT board_id, run_id, run_mode, run_day, bar_date AS date,
       round_even(arg_max(close_price, bar_id) * 100, 0) / 100 + 0 AS close_price
FROM boards
JOIN market_bars ON series_id = vix_id
JOIN runs USING (run_id)
WHERE bar_date BETWEEN DATE '2000-01-01' AND run_day AND isfinite(close_price)
GROUP BY ALL
