-- uses: board_history_panel
WITH prices AS (
    SELECT board_id, 'coin' AS asset, date, local_coin AS local_price, bitcoin AS foreign_price,
           1::DOUBLE AS unit
    FROM board_history_panel
    UNION ALL
    SELECT board_id, 'gold', date, local_gold, gold, 31.1035 FROM board_history_panel
)
SELECT p.board_id, asset, p.date, local_price, foreign_price, fx AS fx_rate,
       (p.date - r.date)::INT AS fx_age_days,
       round_even((local_price / (foreign_price / unit * fx) - 1) * 100 * 100, 0) / 100 + 0
           AS premium_percent
FROM prices p
ASOF JOIN (SELECT board_id, date, fx FROM board_history_panel WHERE fx > 0) r
    ON r.board_id = p.board_id AND r.date <= p.date
WHERE local_price > 0 AND foreign_price > 0
