-- uses: valid_records
SELECT series_id, run_id, date, printf('%.4f', value)::DOUBLE + 0 AS close_price
FROM valid_records
WHERE feed = 'kline'
QUALIFY row_number() OVER (PARTITION BY series_id, run_id, date ORDER BY payload_id, position) = 1
