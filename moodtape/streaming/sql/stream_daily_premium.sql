-- uses: stream_daily_close
WITH assets AS (
    SELECT board_id, 'coin' AS asset, local_coin_id AS local_id, bitcoin_id AS foreign_id, fx_id,
           1::DOUBLE AS unit
    FROM boards
    UNION ALL
    SELECT board_id, 'gold', local_gold_id, gold_id, fx_id, 31.1035 FROM boards
)
SELECT board_id, asset, l.date,
       l.close_price AS local_price, f.close_price AS foreign_price, x.close_price AS fx_rate,
       printf('%.2f', (local_price / (foreign_price / unit * fx_rate) - 1) * 100)::DOUBLE + 0
           AS premium_percent
FROM assets
JOIN stream_daily_close l ON l.series_id = local_id
JOIN stream_daily_close f ON f.series_id = foreign_id AND f.date = l.date
JOIN stream_daily_close x ON x.series_id = fx_id AND x.date = l.date
