-- uses: valued_days, trading_days
SELECT * FROM valued_days SEMI JOIN trading_days USING (series_id, date)
