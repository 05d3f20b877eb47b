-- The collection runs with their UTC day.
SELECT *, (started_at AT TIME ZONE 'UTC')::DATE AS run_day
FROM collection_runs
