-- uses: chart_points
SELECT board_id, series, line_no, epoch_ms, value FROM chart_points WHERE chart = 'coin'
