-- uses: last_landed_records
SELECT series_id, run_id, date, value AS price FROM last_landed_records WHERE feed = 'gold_daily'
