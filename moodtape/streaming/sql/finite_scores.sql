-- uses: legend
-- Every write of a finite sentiment score, with its band.
SELECT obs_id, series_id, obs_date AS date, obs_value AS value, label, color
FROM observations
JOIN series_catalog USING (series_id)
JOIN legend ON trunc(obs_value) >= band_from AND trunc(obs_value) < band_until
WHERE kind IN ('stock_sentiment', 'crypto_sentiment') AND isfinite(obs_value)
