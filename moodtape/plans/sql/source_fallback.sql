-- uses: kline_decode, market_chart_decode
WITH exchange AS (
    SELECT series_id, run_id, date, close_price AS price, 'kline' AS feed
    FROM kline_decode
    JOIN series_catalog USING (series_id)
    WHERE symbol <> ''
)
SELECT * FROM exchange
UNION ALL
SELECT series_id, run_id, date, arg_max(price, (payload_id, position)), 'market_chart'
FROM market_chart_decode
ANTI JOIN exchange USING (series_id, run_id)
GROUP BY series_id, run_id, date
