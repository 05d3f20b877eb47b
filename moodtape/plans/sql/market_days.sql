-- uses: board_history_panel
-- Each market's days with a positive price, and their score if they have one.
SELECT board_id, 'stock' AS market, date, sentiment AS score, sp500 AS price
FROM board_history_panel
WHERE sp500 > 0
UNION ALL
SELECT board_id, 'crypto', date, crypto_sentiment, bitcoin
FROM board_history_panel
WHERE bitcoin > 0
