-- uses: valid_records
SELECT payload_id, position, feed, series_id, run_id, date, value FROM valid_records
