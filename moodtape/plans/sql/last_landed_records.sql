-- uses: valid_records
SELECT *
FROM valid_records
QUALIFY row_number() OVER (
    PARTITION BY feed, series_id, run_id, date ORDER BY payload_id DESC, position DESC) = 1
