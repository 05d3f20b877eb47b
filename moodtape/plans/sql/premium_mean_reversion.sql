-- uses: coin_premiums
WITH fits AS (
    SELECT y.board_id, count(*) AS pairs, regr_slope(y.premium, x.premium) AS slope,
           regr_intercept(y.premium, x.premium) AS intercept
    FROM coin_premiums y
    JOIN coin_premiums x ON x.board_id = y.board_id AND x.date = y.date - 1
    WHERE abs(x.premium) <= 25 AND abs(y.premium) <= 25
    GROUP BY y.board_id
    HAVING count(*) >= 10 AND count(DISTINCT x.premium) > 1
)
SELECT *,
       CASE WHEN slope > 0 AND slope < 1 THEN intercept / (1 - slope) END AS long_run_premium,
       ln(0.5) / ln(CASE WHEN slope > 0 AND slope < 1 THEN slope END) AS half_life_days
FROM fits
