-- uses: banded_days
SELECT kind, date, label, count(*) AS series_count,
       count(*) / sum(count(*)) OVER (PARTITION BY kind, date) AS share
FROM banded_days
WHERE value IS NOT NULL
GROUP BY kind, date, label
