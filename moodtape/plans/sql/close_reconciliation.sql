-- uses: usable_ticks, valued_days
SELECT series_id, date, tick_close, value AS stored_value,
       (value / tick_close - 1) * 100 AS difference_percent,
       CASE WHEN value IS NULL THEN 'not_stored'
            WHEN difference_percent BETWEEN -1 AND 1 THEN 'agrees'
            ELSE 'differs' END AS verdict
FROM (SELECT series_id, date, last(price ORDER BY quoted_at, tick_id) AS tick_close
      FROM usable_ticks
      GROUP BY ALL)
LEFT JOIN valued_days USING (series_id, date)
