-- uses: banded_days
SELECT series_id, date, value AS score,
       list_reduce(list(value) OVER (PARTITION BY series_id ORDER BY date),
                   lambda so_far, newest: 0.1 * newest + 0.9 * so_far) AS smoothed
FROM banded_days
WHERE value BETWEEN 0 AND 100
