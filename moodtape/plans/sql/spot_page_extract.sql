-- uses: valid_records
SELECT feed, series_id, run_id, arg_max(value, payload_id) AS price
FROM valid_records
WHERE feed IN ('fx_spot', 'gold_spot')
GROUP BY ALL
