-- uses: csv_lines
-- The cells of the data lines that have a date cell, as text and as a number.
WITH named AS (
    SELECT file_id, board_id, folder, file_name, line_no, unnest(header) AS column_name,
           generate_subscripts(header, 1) AS column_no, nullif(unnest(cells), '') AS cell
    FROM csv_lines
    WHERE line_no > 0
),
distinct_names AS (
    SELECT * FROM named
    QUALIFY column_no = max(column_no) OVER (PARTITION BY file_id, column_name)
)
SELECT c.*, d.cell AS date_text,
       TRY_CAST(regexp_extract(d.cell, '^(\d{4}-\d\d-\d\d)([ T]\d\d:\d\d:\d\d)?$', 1) AS DATE)
           AS date,
       regexp_extract(c.cell, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS digits,
       CASE WHEN isfinite(TRY_CAST(digits AS DOUBLE)) THEN digits::DOUBLE END AS leading_number,
       CASE WHEN digits = c.cell THEN leading_number END AS number
FROM distinct_names c
JOIN distinct_names d USING (file_id, line_no)
WHERE d.column_name = 'date' AND d.cell IS NOT NULL
