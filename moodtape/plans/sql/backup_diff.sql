-- uses: last_line_cells
WITH prices AS (
    SELECT board_id, file_name, folder, date, max(number) FILTER (column_name = 'price') AS price
    FROM last_line_cells
    SEMI JOIN (SELECT * FROM csv_files WHERE folder = 'backup') USING (board_id, file_name)
    GROUP BY ALL
)
SELECT board_id, file_name, date,
       CASE WHEN b.folder IS NULL THEN 'added'
            WHEN d.folder IS NULL THEN 'removed' ELSE 'revised' END
           AS change_type,
       b.price AS old_price, d.price AS new_price
FROM (SELECT * FROM prices WHERE folder = 'backup') b
FULL JOIN (SELECT * FROM prices WHERE folder = 'data') d USING (board_id, file_name, date)
WHERE change_type <> 'revised' OR b.price IS DISTINCT FROM d.price
