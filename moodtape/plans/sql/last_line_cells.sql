-- uses: csv_cells
-- The cells of each file's last line for each valid date.
SELECT *
FROM csv_cells
WHERE date IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, date)
