-- uses: runs, crypto_sentiment_decode, source_fallback
SELECT *
FROM (SELECT board_id, run_id, date, score AS crypto_sentiment
      FROM boards JOIN crypto_sentiment_decode ON series_id = crypto_sentiment_id)
FULL JOIN (
    SELECT board_id, run_id, date,
           max(price) FILTER (series_id = bitcoin_id) AS bitcoin,
           max(price) FILTER (series_id = ethereum_id) AS ethereum,
           max(price) FILTER (series_id = solana_id) AS solana,
           max(price) FILTER (series_id = ripple_id) AS ripple
    FROM boards
    JOIN source_fallback ON series_id IN (bitcoin_id, ethereum_id, solana_id, ripple_id)
    GROUP BY ALL
) USING (board_id, run_id, date)
JOIN runs USING (run_id)
