-- uses: stored_days, trading_days
SELECT series_id, date,
       CASE WHEN isodow(date) > 5 THEN 'weekend' ELSE 'holiday' END AS reason, value
FROM stored_days
JOIN series_catalog USING (series_id)
ANTI JOIN trading_days USING (series_id, date)
