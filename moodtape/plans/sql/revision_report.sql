WITH days AS (
    SELECT series_id, obs_date AS date,
           list(CASE WHEN isfinite(obs_value) THEN obs_value END ORDER BY obs_id) AS reported,
           arg_max(loaded_at, obs_id) AS last_loaded
    FROM observations
    GROUP BY ALL
)
SELECT series_id, date, reported[1] AS first_reported, reported[-1] AS last_reported,
       len(reported) AS versions,
       (last_reported / nullif(first_reported, 0) - 1) * 100 AS change_percent,
       ((last_loaded AT TIME ZONE 'UTC')::DATE - date)::INT AS days_late
FROM days
WHERE first_reported IS DISTINCT FROM last_reported
