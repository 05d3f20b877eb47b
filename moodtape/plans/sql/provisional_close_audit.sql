-- uses: runs, source_fallback
WITH fetched AS (SELECT * FROM source_fallback JOIN runs USING (run_id)),
provisional AS (
    SELECT * FROM fetched WHERE run_mode = 'daily' AND run_day = date
    QUALIFY run_id = max(run_id) OVER (PARTITION BY series_id, date)
),
settled AS (
    SELECT * FROM fetched WHERE run_day > date
    QUALIFY run_id = max(run_id) OVER (PARTITION BY series_id, date)
)
SELECT series_id, date, p.price AS provisional_price, s.price AS settled_price,
       s.run_id AS settled_run_id, (p.price / nullif(s.price, 0) - 1) * 100 AS error_percent,
       p.feed <> s.feed AS feed_changed
FROM provisional p
JOIN settled s USING (series_id, date)
WHERE p.price <> s.price
