-- uses: valid_records
WITH first_responses AS (
    SELECT min(payload_id) AS payload_id
    FROM valid_records
    WHERE feed = 'stock_sentiment'
    GROUP BY series_id, run_id
)
SELECT series_id, run_id, date, round_even(value, 0)::INT AS score
FROM valid_records
JOIN first_responses USING (payload_id)
QUALIFY row_number() OVER (PARTITION BY payload_id, date ORDER BY epoch DESC, position DESC) = 1
