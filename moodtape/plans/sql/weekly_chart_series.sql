-- uses: valued_days
SELECT series_id, date - (isodow(date) - 1)::INT AS week_start, count(*) AS points,
       arg_min(value, date) AS open_value, max(value) AS high_value, min(value) AS low_value,
       arg_max(value, date) AS close_value
FROM valued_days
GROUP BY ALL
