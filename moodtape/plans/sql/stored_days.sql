-- The last write of each series and day, with a null value if it isn't finite.
SELECT series_id, obs_date AS date, CASE WHEN isfinite(obs_value) THEN obs_value END AS value,
       origin, obs_id
FROM observations
QUALIFY obs_id = max(obs_id) OVER (PARTITION BY series_id, obs_date)
