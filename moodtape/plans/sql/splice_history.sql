WITH per_origin AS (
    SELECT series_id, obs_date AS date, origin, arg_max_null(obs_value, obs_id) AS value
    FROM observations
    WHERE origin IN ('live', 'archive')
    GROUP BY ALL
)
SELECT series_id, date, value, origin
FROM per_origin
WHERE isfinite(value)
QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY origin = 'live' DESC) = 1
