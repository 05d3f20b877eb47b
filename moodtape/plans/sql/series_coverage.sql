-- uses: stored_days
SELECT c.series_id, kind,
       (SELECT count(*) FROM observations o WHERE o.series_id = c.series_id) AS stored_rows,
       count(date) AS stored_days, count(value) AS valued_days,
       min(date) FILTER (value IS NOT NULL) AS first_date,
       max(date) FILTER (value IS NOT NULL) AS last_date
FROM series_catalog c
LEFT JOIN stored_days USING (series_id)
GROUP BY c.series_id, kind
