-- The distinct ticks that have a time and a real price.
SELECT DISTINCT *, (quoted_at AT TIME ZONE 'UTC')::DATE AS date
FROM ticks
WHERE quoted_at IS NOT NULL AND isfinite(price) AND price > 0
