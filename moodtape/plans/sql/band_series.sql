-- uses: banded_days
SELECT series_id, date, trunc(value) + 0 AS score, label, color FROM banded_days
