-- uses: banded_days
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY series_id ORDER BY date)
           - row_number() OVER (PARTITION BY series_id, label ORDER BY date) AS spell
    FROM banded_days
    WHERE value IS NOT NULL
)
SELECT series_id, min(date) AS start_date, max(date) AS end_date, label, count(*) AS points,
       avg(value) AS mean_score,
       lead(label) OVER (PARTITION BY series_id ORDER BY min(date)) AS next_label
FROM numbered
GROUP BY series_id, label, spell
