-- uses: board_history_panel
WITH pairs AS (
    SELECT board_id, series, date, price,
           CASE WHEN series IN ('nasdaq', 'sp500', 'vix') THEN sentiment ELSE crypto_sentiment END
               AS score
    FROM (UNPIVOT board_history_panel ON nasdaq, sp500, vix, bitcoin, ethereum, solana, ripple
          INTO NAME series VALUE price)
    WHERE price > 0 AND score BETWEEN 0 AND 100
),
steps AS (
    SELECT board_id, series,
           score - lag(score) OVER days AS x, ln(price / lag(price) OVER days) AS y
    FROM pairs
    WINDOW days AS (PARTITION BY board_id, series ORDER BY date)
)
SELECT board_id, series, count(x) AS step_count,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM steps
GROUP BY board_id, series
HAVING count(x) >= 3
