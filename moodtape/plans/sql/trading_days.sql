-- Each catalogued series' trading days, from its first observation through the newest of any.
WITH spans AS (
    SELECT series_id, calendar, min(obs_date) AS first_day, max(obs_date) AS last_day,
           (SELECT max(obs_date) FROM observations) AS newest_day
    FROM observations
    JOIN series_catalog USING (series_id)
    GROUP BY series_id, calendar
),
days AS (
    SELECT *, unnest(generate_series(first_day, newest_day, INTERVAL 1 DAY))::DATE AS date
    FROM spans
)
SELECT series_id, date, last_day
FROM days
ANTI JOIN market_holidays h ON h.calendar = days.calendar AND h.holiday_date = days.date
WHERE calendar IS NULL OR isodow(date) <= 5
