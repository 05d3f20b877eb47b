-- uses: csv_cells
WITH charted (chart, series, file_name, column_name) AS (
    VALUES ('stock', 'sentiment', 'stock.csv', 'sentiment'),
           ('stock', 'sp500', 'stock.csv', 'sp500'),
           ('stock', 'nasdaq', 'stock.csv', 'nasdaq'),
           ('stock', 'vix', 'vix_index.csv', 'close_price'),
           ('coin', 'crypto_sentiment', 'coin.csv', 'crypto_sentiment'),
           ('coin', 'bitcoin', 'coin.csv', 'bitcoin'),
           ('coin', 'ethereum', 'coin.csv', 'ethereum'),
           ('coin', 'solana', 'coin.csv', 'solana'),
           ('coin', 'ripple', 'coin.csv', 'ripple'),
           ('premium', 'coin_premium', 'coin_premium.csv', 'premium_percent'),
           ('premium', 'gold_premium', 'gold.csv', 'premium_percent')
)
SELECT chart, date, board_id, series, line_no, epoch_ms(date) AS epoch_ms, leading_number AS value
FROM csv_cells
JOIN charted USING (file_name, column_name)
JOIN boards USING (board_id)
WHERE folder = 'site' AND date IS NOT NULL AND leading_number IS NOT NULL
  AND list_contains(hidden_series, series) IS NOT TRUE
  AND (chart_period = 'all'
       OR (SELECT epoch_us(max(started_at)) FROM collection_runs) - epoch_us(date) BETWEEN 0
          AND CASE WHEN chart_period IN ('30', '180', '365') THEN chart_period::INT ELSE 90 END
              * 86400000000)
