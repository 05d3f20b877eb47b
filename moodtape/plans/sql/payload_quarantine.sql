-- uses: payload_records, valid_records
SELECT payload_id, 0 AS position, feed, series_id, run_id,
       CASE
           WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
           WHEN coalesce(trim(body, E' \t\r\n'), '') = '' THEN 'blank_body'
           WHEN NOT json_valid(body) AND feed IN (
               'stock_sentiment', 'crypto_sentiment', 'kline', 'market_chart', 'local_candle',
               'gold_daily', 'local_ticker', 'foreign_ticker') THEN 'bad_json'
           ELSE 'no_records'
       END AS reason
FROM raw_payloads
ANTI JOIN valid_records USING (payload_id)
UNION ALL
SELECT payload_id, position, feed, series_id, run_id, 'bad_record'
FROM payload_records
SEMI JOIN valid_records USING (payload_id)
WHERE date IS NULL OR value IS NULL
