-- uses: csv_cells
SELECT file_id, line_no, column_name, cell FROM csv_cells
