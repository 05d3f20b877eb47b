-- uses: price_days
SELECT series_id, date, value,
       avg(value) OVER (days RANGE INTERVAL 29 DAY PRECEDING) AS mean_30,
       avg(value) OVER (days RANGE INTERVAL 89 DAY PRECEDING) AS mean_90,
       min(value) OVER (days RANGE INTERVAL 364 DAY PRECEDING) AS low_365,
       max(value) OVER (days RANGE INTERVAL 364 DAY PRECEDING) AS high_365,
       (value / max(value) OVER days - 1) * 100 AS drawdown_percent
FROM price_days
WINDOW days AS (PARTITION BY series_id ORDER BY date)
