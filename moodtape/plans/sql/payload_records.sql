-- Every record of every readable response. A bad record has a null date or value.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM raw_payloads
    WHERE http_status = 200
),
list_layouts (feed, list_path, time_path, value_path) AS (
    VALUES ('stock_sentiment', '$.sentiment_historical.data', '$.x', '$.y'),
           ('crypto_sentiment', '$.data', '$.timestamp', '$.value'),
           ('kline', '$', '$[0]', '$[4]'),
           ('market_chart', '$.prices', '$[0]', '$[1]'),
           ('local_candle', '$', '$.candle_date_time_utc', '$.trade_price')
),
listed AS (
    SELECT payload_id, generate_subscripts(items, 1) AS position,
           unnest(items) ->> time_path AS time_text, unnest(items) ->> value_path AS value_text
    FROM (SELECT payload_id, time_path, value_path,
                 json_extract(json_extract(doc, list_path), '$[*]') AS items
          FROM documents
          JOIN list_layouts USING (feed))
),
rate_tables AS (
    SELECT payload_id,
           regexp_extract(
               body,
               '(?s)(?i:<table\s(?:[^>]*\s)?class)=["''](?:[^"'']*\s)?tbl_exchange'
               || '(?:\s[^"'']*)?["''][^>]*>(.*?)(?i:</table>)', 1) AS content
    FROM documents
    WHERE feed = 'fx_table'
),
rate_rows AS (
    SELECT payload_id, position,
           [regexp_replace(cell, '<[^>]*>', '', 'g')
            FOR cell IN regexp_extract_all(tr, '(?is)<td(?:\s[^>]*)?>(.*?)</td>', 1)] AS cells
    FROM rate_tables,
         unnest([tr FOR tr IN regexp_extract_all(content, '(?is)<tr(?:\s[^>]*)?>(.*?)</tr>', 1)
                 IF regexp_matches(tr, '(?i)<td[\s>]')]) WITH ORDINALITY AS trs (tr, position)
),
spot_rates AS (
    SELECT payload_id,
           [tr FOR tr IN regexp_split_to_array(body, '(?i)</tr>')
            IF regexp_matches(tr, '(?is)<th[\s>].*기준 원달러 환율.*</th>')][1]
               .regexp_extract('(?is)기준 원달러 환율.*?</th>.*?<td[^>]*>(.*?)</td>', 1)
               .regexp_replace('<[^>]*>|원|,', '', 'g') AS value_text
    FROM documents
    WHERE feed = 'fx_spot'
),
gold_quotes AS (
    SELECT payload_id,
           regexp_extract(
               body,
               '(?s)(?i:<p\s(?:[^>]*\s)?class)=["''](?:[^"'']*\s)?no_today'
               || '(?:\s[^"'']*)?["''][^>]*>(.*?)(?i:</p>)', 1)
               .regexp_replace('<[^>]*>', '', 'g')
               .regexp_extract('[0-9,.]+')
               .replace(',', '') AS value_text
    FROM documents
    WHERE feed = 'gold_spot'
),
texts AS (
    SELECT * FROM listed
    UNION ALL SELECT payload_id, position, cells[1], replace(cells[2], ',', '') FROM rate_rows
    UNION ALL SELECT payload_id, 1, NULL, value_text FROM spot_rates
    UNION ALL SELECT payload_id, 1, NULL, value_text FROM gold_quotes
    UNION ALL
    SELECT payload_id, 1, NULL,
           CASE feed
               WHEN 'gold_daily' THEN replace(doc ->> '$.result.output[0].end_pr', ',', '')
               WHEN 'local_ticker' THEN doc ->> '$[0].trade_price'
               ELSE doc ->> '$.price'
           END
    FROM documents
    WHERE feed IN ('gold_daily', 'local_ticker', 'foreign_ticker')
),
parsed AS (
    SELECT payload_id, position,
           '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$' AS decimal_form,
           trim(time_text, E' \t\r\n') AS stamp,
           TRY_CAST(regexp_extract(stamp, decimal_form) AS DOUBLE) AS epoch,
           TRY_CAST(regexp_extract(trim(value_text, E' \t\r\n'), decimal_form) AS DOUBLE) AS number
    FROM texts
)
SELECT payload_id, position::INT AS position, feed, series_id, run_id, epoch,
       CASE
           WHEN feed = 'gold_daily' THEN request_date
           WHEN feed LIKE '%spot' OR feed LIKE '%ticker' THEN (fetched_at AT TIME ZONE 'UTC')::DATE
           WHEN feed = 'local_candle' THEN TRY_CAST(
               regexp_extract(stamp, '^(\d{4}-\d\d-\d\d)([ T]\d\d:\d\d:\d\d)?$', 1) AS DATE)
           WHEN feed = 'fx_table' THEN try_strptime(
               regexp_extract(stamp, '^\d{4}\.\d\d?\.\d\d?$'), '%Y.%m.%d')::DATE
           WHEN feed = 'crypto_sentiment' THEN CASE WHEN epoch >= 0 AND epoch < 253402300800
               THEN DATE '1970-01-01' + floor(epoch / 86400)::INT END
           WHEN epoch >= 0 AND epoch < 253402300800000
               THEN DATE '1970-01-01' + floor(epoch / 86400000)::INT
       END AS date,
       CASE
           WHEN NOT isfinite(number) THEN NULL
           WHEN feed = 'stock_sentiment' AND abs(number) > 1e9 THEN NULL
           WHEN feed = 'crypto_sentiment' AND number IS DISTINCT FROM TRY_CAST(number AS INT)
               THEN NULL
           ELSE number
       END AS value
FROM parsed
JOIN raw_payloads USING (payload_id)
