-- uses: stored_days, trading_days
WITH judged AS (
    SELECT series_id, date, value,
           CASE
               WHEN last_day IS NULL THEN 'off_calendar'
               WHEN value IS NULL THEN 'missing'
               WHEN CASE WHEN kind IN ('stock_sentiment', 'crypto_sentiment')
                         THEN value BETWEEN 0 AND 100 ELSE value > 0 END THEN 'accepted'
               ELSE 'out_of_range'
           END AS verdict
    FROM series_catalog
    JOIN stored_days USING (series_id)
    LEFT JOIN trading_days USING (series_id, date)
),
good AS (
    SELECT *, max(date) OVER (PARTITION BY series_id) AS last_good
    FROM judged
    WHERE verdict = 'accepted'
),
published AS (
    SELECT t.series_id, count(*) FILTER (g.date < t.date) AS carried, avg(g.value) AS mean_value
    FROM trading_days t
    ASOF JOIN good g ON g.series_id = t.series_id AND g.date <= t.date
    WHERE t.date <= last_good
    GROUP BY ALL
)
SELECT series_id,
       count(*) FILTER (verdict = 'off_calendar') AS off_calendar,
       count(*) FILTER (verdict = 'missing') AS missing,
       count(*) FILTER (verdict = 'out_of_range') AS out_of_range,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       coalesce(carried, 0) AS filled, mean_value
FROM series_catalog
LEFT JOIN judged USING (series_id)
LEFT JOIN published USING (series_id)
GROUP BY ALL
