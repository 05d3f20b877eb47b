-- uses: runs
SELECT series_id, run_id, bar_date AS date,
       CASE WHEN isfinite(close_price) THEN close_price END AS close_price
FROM market_bars
JOIN runs USING (run_id)
WHERE bar_date BETWEEN DATE '2000-01-01' AND run_day
QUALIFY bar_id = max(bar_id) OVER (PARTITION BY series_id, run_id, bar_date)
