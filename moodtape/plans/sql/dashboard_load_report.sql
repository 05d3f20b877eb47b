-- uses: csv_cells
SELECT board_id, file_name,
       CASE WHEN file_id IS NULL THEN 'missing' WHEN lines IS NULL THEN 'empty' ELSE 'loaded' END
           AS state,
       coalesce(lines, 0) AS row_count
FROM (SELECT board_id,
             unnest(['stock.csv', 'coin.csv', 'vix_index.csv', 'coin_premium.csv', 'gold.csv'])
                 AS file_name
      FROM boards)
LEFT JOIN (SELECT * FROM csv_files WHERE folder = 'site') USING (board_id, file_name)
LEFT JOIN (SELECT file_id, count(DISTINCT line_no) AS lines FROM csv_cells GROUP BY ALL)
    USING (file_id)
