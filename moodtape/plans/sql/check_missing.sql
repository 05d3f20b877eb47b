-- uses: stored_days, trading_days
WITH expected AS (
    SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS from_end
    FROM trading_days
    LEFT JOIN stored_days USING (series_id, date)
),
lacking AS (
    SELECT *, from_end - row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS gap
    FROM expected
    WHERE value IS NULL
)
SELECT series_id, min(date) AS gap_start, max(date) AS gap_end,
       count(*) - count(obs_id) AS absent_days, count(obs_id) AS empty_days, gap = 0 AS is_open
FROM lacking
GROUP BY series_id, gap
