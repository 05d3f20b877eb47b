-- uses: board_history_panel
SELECT board_id, fx_id, date, (local_coin / (bitcoin * fx) - 1) * 100 AS premium
FROM board_history_panel
JOIN boards USING (board_id)
WHERE local_coin > 0 AND bitcoin > 0 AND fx > 0
