-- uses: timely_ticks
SELECT series_id, date, last(price ORDER BY quoted_at, tick_id) AS close_price,
       max(quoted_at) AS closed_at, count(*) AS tick_count
FROM timely_ticks
GROUP BY ALL
