-- uses: stored_days
SELECT series_id, date, value FROM stored_days WHERE value IS NOT NULL
