-- uses: stock_panel_daily, coin_panel_daily, volatility_series_daily
-- uses: coin_premium_snapshot, gold_premium_snapshot
WITH stored_rows (table_name, board_id, date, cells) AS (
    SELECT 'stock', board_id, date, [nasdaq, sp500, sentiment]
    FROM stock_panel_daily
    UNION ALL
    SELECT 'coin', board_id, date, [crypto_sentiment, bitcoin, ethereum, solana, ripple]
    FROM coin_panel_daily
    UNION ALL
    SELECT 'volatility', board_id, date, [close_price]
    FROM volatility_series_daily
    UNION ALL
    SELECT 'coin_premium', board_id, date, [local_price, foreign_price, fx_rate, premium_percent]
    FROM coin_premium_snapshot
    UNION ALL
    SELECT 'gold_premium', board_id, date, [local_price, foreign_price, fx_rate, premium_percent]
    FROM gold_premium_snapshot
)
SELECT board_id, table_name, count(date) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       min(date) AS first_date, max(date) AS last_date
FROM (SELECT board_id,
             unnest(['stock', 'coin', 'volatility', 'coin_premium', 'gold_premium']) AS table_name
      FROM boards)
LEFT JOIN stored_rows USING (board_id, table_name)
GROUP BY board_id, table_name
