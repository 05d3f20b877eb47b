-- uses: valid_records
SELECT payload_id, position, series_id, run_id, date,
       round_even(value * 10000, 0) / 10000 + 0 AS price
FROM valid_records
WHERE feed = 'market_chart'
