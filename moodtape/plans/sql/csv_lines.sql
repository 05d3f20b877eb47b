-- Every line that counts of every file, numbered from 0, as trimmed cells cut to its header.
WITH split_lines AS (
    SELECT file_id, board_id, folder, file_name, (place - 1)::INT AS line_no,
           [trim(cell, E' \t\r') FOR cell IN string_split(line, ',')] AS cells
    FROM csv_files,
         unnest([line FOR line IN string_split(file_text, E'\n') IF trim(line, E' \t\r') <> ''])
             WITH ORDINALITY AS lines (line, place)
)
SELECT l.* REPLACE (list_resize(l.cells, len(h.cells), '') AS cells), h.cells AS header
FROM split_lines l
JOIN split_lines h ON h.file_id = l.file_id AND h.line_no = 0
