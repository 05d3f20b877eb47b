-- uses: runs, market_close_scan, stock_sentiment_decode
SELECT *
FROM (SELECT board_id, run_id, date, close_price AS nasdaq
      FROM boards JOIN market_close_scan ON series_id = nasdaq_id)
FULL JOIN (SELECT board_id, run_id, date, close_price AS sp500
           FROM boards JOIN market_close_scan ON series_id = sp500_id)
    USING (board_id, run_id, date)
FULL JOIN (SELECT board_id, run_id, date, score AS sentiment
           FROM boards JOIN stock_sentiment_decode ON series_id = sentiment_id)
    USING (board_id, run_id, date)
JOIN runs USING (run_id)
