-- uses: last_line_cells
SELECT board_id, date,
       max(number) FILTER (file_name = 'btc_price.csv' AND column_name = 'price') AS btc,
       max(number) FILTER (file_name = 'crypto_sentiment.csv' AND column_name = 'sentiment_value'
                           AND number = TRY_CAST(number AS INT))::INT AS crypto_sentiment,
       max(cell) FILTER (file_name = 'crypto_sentiment.csv' AND column_name = 'classification')
           AS classification,
       max(number) FILTER (file_name = 'eth_price.csv' AND column_name = 'price') AS eth,
       max(number) FILTER (file_name = 'sol_price.csv' AND column_name = 'price') AS sol,
       max(number) FILTER (file_name = 'xrp_price.csv' AND column_name = 'price') AS xrp
FROM last_line_cells
WHERE folder = 'data' AND file_name IN (
    'btc_price.csv', 'eth_price.csv', 'sol_price.csv', 'xrp_price.csv', 'crypto_sentiment.csv')
GROUP BY ALL
