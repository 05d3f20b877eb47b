-- uses: finite_scores
WITH current_scores AS (
    SELECT * FROM finite_scores
    QUALIFY date = max(date) OVER (PARTITION BY series_id ORDER BY obs_id)
)
SELECT obs_id, series_id, date, value AS score,
       lag(label) OVER (PARTITION BY series_id ORDER BY obs_id) AS previous_label, label
FROM current_scores
QUALIFY previous_label <> label
