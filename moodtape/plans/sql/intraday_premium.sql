-- uses: usable_ticks
WITH instants AS (
    SELECT series_id, quoted_at, arg_max(price, tick_id) AS price FROM usable_ticks GROUP BY ALL
)
SELECT board_id, l.tick_id, l.quoted_at, l.price AS local_price, f.price AS foreign_price,
       x.price AS fx_rate, (l.price / (f.price * x.price) - 1) * 100 AS premium_percent
FROM boards
JOIN usable_ticks l ON l.series_id = local_coin_id
ASOF JOIN instants f ON f.series_id = bitcoin_id AND f.quoted_at <= l.quoted_at
ASOF JOIN instants x ON x.series_id = fx_id AND x.quoted_at <= l.quoted_at
WHERE least(f.quoted_at, x.quoted_at) >= l.quoted_at - INTERVAL 120 HOUR
