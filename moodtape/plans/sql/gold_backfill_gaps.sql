-- uses: runs, gold_daily_decode
WITH requests AS (
    SELECT series_id, request_date AS date, count(*) AS attempts,
           bool_or(json_extract(CASE WHEN http_status = 200 AND json_valid(body) THEN body END,
                                '$.result.output')::VARCHAR = '[]') AS is_closed
    FROM raw_payloads
    WHERE feed = 'gold_daily' AND request_date IS NOT NULL
    GROUP BY ALL
),
spans AS (
    SELECT series_id, min(date) AS first_day,
           (SELECT max(run_day) FROM runs WHERE run_mode = 'full') AS last_day
    FROM requests
    GROUP BY series_id
),
expected AS (
    SELECT series_id, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS date
    FROM spans
)
SELECT series_id, date, coalesce(attempts, 0) AS attempts
FROM expected
LEFT JOIN requests USING (series_id, date)
ANTI JOIN gold_daily_decode USING (series_id, date)
WHERE is_closed IS NOT TRUE
