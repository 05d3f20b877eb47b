-- uses: market_days, legend
WITH outcomes AS (
    SELECT board_id, market, d.score,
           (arg_min(later.price, later.date) / d.price - 1) * 100 AS change
    FROM market_days d
    JOIN market_days later USING (board_id, market)
    WHERE later.date - d.date BETWEEN 30 AND 37
    GROUP BY board_id, market, d.date, d.score, d.price
)
SELECT board_id, market, label, count(*) AS cases, avg(change) AS mean_return,
       count(*) FILTER (change > 0) / count(*) AS share_up
FROM outcomes
JOIN legend ON trunc(score) >= band_from AND trunc(score) < band_until
GROUP BY ALL
