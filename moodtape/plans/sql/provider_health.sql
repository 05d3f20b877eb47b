-- uses: valid_records
SELECT run_id, feed,
       count(*) AS payloads,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS http_errors,
       coalesce(sum(records), 0)::BIGINT AS valid_records,
       count(DISTINCT series_id) AS series_asked,
       series_asked - count(DISTINCT series_id) FILTER (records > 0) AS series_empty
FROM raw_payloads
LEFT JOIN (SELECT payload_id, count(*) AS records FROM valid_records GROUP BY ALL)
    USING (payload_id)
GROUP BY run_id, feed
