-- uses: stored_days, legend
SELECT series_id, kind, date, value, label, color
FROM stored_days
JOIN series_catalog USING (series_id)
LEFT JOIN legend ON trunc(value) >= band_from AND trunc(value) < band_until
WHERE kind IN ('stock_sentiment', 'crypto_sentiment')
