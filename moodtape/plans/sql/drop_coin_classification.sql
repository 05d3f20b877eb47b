-- uses: csv_lines
SELECT board_id, line_no,
       coalesce(array_to_string(
           list_where(cells, [heading <> 'classification' FOR heading IN header]), ','), '')
           AS line_text,
       list_contains(header, 'classification') AS rewritten
FROM csv_lines
WHERE folder = 'site' AND file_name = 'coin.csv'
