-- uses: runs
WITH known AS (
    SELECT run_id, run_day, series_id, obs_date, arg_max_null(obs_value, obs_id) AS known_value
    FROM runs
    JOIN observations ON loaded_at <= started_at
    GROUP BY ALL
)
SELECT run_id, series_id, max(obs_date) AS date, arg_max(known_value, obs_date) AS value,
       (run_day - max(obs_date))::INT AS age_days
FROM known
WHERE isfinite(known_value)
GROUP BY run_id, run_day, series_id
