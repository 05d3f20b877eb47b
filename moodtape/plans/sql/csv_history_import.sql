-- uses: csv_cells
WITH coins (series, short) AS (
    VALUES ('bitcoin', 'btc'), ('ethereum', 'eth'), ('solana', 'sol'), ('ripple', 'xrp')
),
spellings (series, file_name, column_name) AS (
    SELECT series, 'coin.csv', unnest([series, short, 'price_' || short || '_price']) FROM coins
    UNION ALL SELECT series, short || '_price.csv', 'price' FROM coins
    UNION ALL SELECT 'crypto_sentiment', 'coin.csv',
                     unnest(['crypto_sentiment', 'crypto_sentiment_value', 'sentiment_value'])
    UNION ALL SELECT 'crypto_sentiment', 'crypto_sentiment.csv', 'sentiment_value'
)
SELECT board_id, series, date, number AS value, file_id
FROM csv_cells
JOIN spellings USING (file_name, column_name)
WHERE date IS NOT NULL AND number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY board_id, series, date
    ORDER BY folder = 'site' DESC, folder = 'data' DESC, file_id DESC, line_no DESC, column_no DESC
) = 1
