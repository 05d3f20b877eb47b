-- uses: valued_days, price_days
SELECT series_id, date,
       CASE WHEN kind IN ('stock_sentiment', 'crypto_sentiment') THEN 'score_range'
            ELSE 'non_positive' END AS reason,
       value, NULL::DOUBLE AS previous_value
FROM valued_days
JOIN series_catalog USING (series_id)
WHERE CASE reason WHEN 'score_range' THEN value < 0 OR value > 100 ELSE value <= 0 END
UNION ALL
SELECT series_id, date, 'large_move', value, previous
FROM price_days
WHERE value / previous - 1 > 0.25 OR value / previous - 1 < -0.25
