-- uses: stored_days
SELECT series_id, date, value, origin, obs_id FROM stored_days
