SELECT series_id, obs_date AS date, CASE WHEN isfinite(obs_value) THEN obs_value END AS value,
       origin, obs_id
FROM observations
WHERE (loaded_at AT TIME ZONE 'UTC')::DATE - obs_date <= 7
QUALIFY obs_id = max(obs_id) OVER (PARTITION BY series_id, obs_date)
