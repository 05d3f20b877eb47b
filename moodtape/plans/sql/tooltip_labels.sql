-- uses: chart_points
WITH rounded AS (
    SELECT *,
           CASE WHEN series LIKE '%sentiment' THEN 0 WHEN series = 'ripple' THEN 4 ELSE 2 END
               AS places,
           (10 ** places)::SMALLINT AS scale,
           round(abs(value)::VARCHAR::DECIMAL(38, 18) * scale)::HUGEINT AS units
    FROM chart_points
)
SELECT board_id, series, line_no, strftime(date, '%Y-%m-%d') AS date_text,
       concat(CASE WHEN chart = 'coin' AND places > 0 THEN '$' END,
              CASE WHEN value < 0 AND units > 0 THEN '-' END,
              format('{:,}', (units // scale)::BIGINT),
              CASE WHEN places > 0 THEN '.' || lpad((units % scale)::VARCHAR, places, '0') END,
              CASE WHEN chart = 'premium' THEN '%' END) AS label
FROM rounded
