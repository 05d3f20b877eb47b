-- uses: stored_days
SELECT series_id, (row_number() OVER (PARTITION BY series_id ORDER BY date))::INT AS line_no,
       strftime(date, '%Y-%m-%d') AS date_text, value
FROM stored_days
