-- uses: stored_days
SELECT series_id, max(date) AS last_date, arg_max_null(value, date) AS last_close,
       max(date) FILTER (value IS NOT NULL) AS valid_date, arg_max(value, date) AS valid_value
FROM stored_days
GROUP BY series_id
