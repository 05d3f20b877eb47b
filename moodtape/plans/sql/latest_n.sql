-- uses: valued_days
SELECT *, (row_number() OVER (PARTITION BY series_id ORDER BY date DESC))::INT AS recency
FROM valued_days
QUALIFY recency <= 200
