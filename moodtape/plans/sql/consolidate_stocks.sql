-- uses: last_line_cells
SELECT board_id, date,
       max(number) FILTER (file_name = 'nasdaq_index.csv' AND column_name = 'close_price')
           AS nasdaq,
       max(number) FILTER (file_name = 'sp500_index.csv' AND column_name = 'close_price') AS sp500,
       max(number) FILTER (file_name = 'stock_sentiment.csv' AND column_name = 'sentiment_value')
           AS sentiment
FROM last_line_cells
WHERE folder = 'data'
  AND file_name IN ('nasdaq_index.csv', 'sp500_index.csv', 'stock_sentiment.csv')
GROUP BY ALL
