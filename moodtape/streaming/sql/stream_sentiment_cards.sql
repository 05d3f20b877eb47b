-- uses: finite_scores
SELECT series_id, date, trunc(value) + 0 AS score, label, color
FROM finite_scores
QUALIFY row_number() OVER (PARTITION BY series_id ORDER BY date DESC, obs_id DESC) = 1
