-- uses: valued_days
-- The positive values of the price series, each with the one before it.
SELECT series_id, kind, date, value,
       lag(value) OVER (PARTITION BY series_id ORDER BY date) AS previous
FROM valued_days
JOIN series_catalog USING (series_id)
WHERE kind NOT IN ('stock_sentiment', 'crypto_sentiment') AND value > 0
