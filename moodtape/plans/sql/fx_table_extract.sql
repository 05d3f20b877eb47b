-- uses: valid_records, runs
SELECT payload_id, position, series_id, run_id, date, value AS rate
FROM valid_records
JOIN runs USING (run_id)
WHERE feed = 'fx_table' AND date BETWEEN DATE '2000-01-01' AND run_day
