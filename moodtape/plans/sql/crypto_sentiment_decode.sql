-- uses: last_landed_records
SELECT series_id, run_id, date, value::INT AS score
FROM last_landed_records
WHERE feed = 'crypto_sentiment'
