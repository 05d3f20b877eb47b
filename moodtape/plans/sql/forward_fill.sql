-- uses: trading_days, trading_day_normalize
SELECT t.series_id, t.date, v.value, v.date AS value_date,
       coalesce(v.date < t.date, false) AS is_filled
FROM trading_days t
ASOF LEFT JOIN trading_day_normalize v ON v.series_id = t.series_id AND v.date <= t.date
WHERE t.date <= t.last_day
