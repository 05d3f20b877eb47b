-- uses: valued_days
WITH slots AS (
    UNPIVOT (SELECT * EXCLUDE (title, chart_period, hidden_series) FROM boards)
    ON COLUMNS(* EXCLUDE (board_id)) INTO NAME slot_column VALUE series_id
)
PIVOT (SELECT board_id, date, slot_column[:-4] AS slot, value
       FROM slots JOIN valued_days USING (series_id))
ON slot IN ('nasdaq', 'sp500', 'sentiment', 'vix', 'crypto_sentiment', 'bitcoin', 'ethereum',
            'solana', 'ripple', 'local_coin', 'local_gold', 'gold', 'fx')
USING max(value)
