-- uses: market_days
WITH meanings AS (
    SELECT board_id, market, date, CASE WHEN score < 25 THEN 'buy' ELSE 'sell' END AS signal,
           score, price
    FROM market_days
    WHERE score < 25 OR score >= 76
    QUALIFY date >= min(date) FILTER (score < 25) OVER (PARTITION BY board_id, market)
),
turns AS (
    SELECT * FROM meanings
    QUALIFY signal IS DISTINCT FROM lag(signal) OVER (PARTITION BY board_id, market ORDER BY date)
)
SELECT *,
       CASE WHEN signal = 'sell'
           THEN (price / lag(price) OVER (PARTITION BY board_id, market ORDER BY date) - 1) * 100
       END AS return_percent
FROM turns
