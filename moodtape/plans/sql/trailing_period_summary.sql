-- uses: valued_days
SELECT series_id, period, count(*) AS points,
       arg_min(value, date) AS start_value, arg_max(value, date) AS end_value,
       min(value) AS min_value, max(value) AS max_value,
       (end_value / nullif(start_value, 0) - 1) * 100 AS change_percent
FROM (SELECT *, unnest(['30', '90', '180', '365', 'all']) AS period FROM valued_days)
WHERE period = 'all'
   OR (SELECT epoch_us(max(started_at)) FROM collection_runs) - epoch_us(date)
      BETWEEN 0 AND TRY_CAST(period AS INT) * 86400000000
GROUP BY series_id, period
