-- uses: last_line_cells, coin_fetches
WITH in_files AS (
    SELECT * FROM last_line_cells WHERE folder = 'site' AND file_name = 'coin.csv'
),
incoming AS (
    SELECT board_id, date,
           unnest(['crypto_sentiment', 'bitcoin', 'ethereum', 'solana', 'ripple']) AS column_name,
           unnest([crypto_sentiment, bitcoin, ethereum, solana, ripple]) AS number
    FROM coin_fetches
    SEMI JOIN in_files USING (board_id)
    WHERE run_id = (SELECT max(run_id) FROM collection_runs WHERE run_mode = 'daily')
      AND date = run_day
),
cells AS (
    SELECT board_id, date, column_name, number, cell
    FROM in_files ANTI JOIN incoming USING (board_id, date)
    UNION ALL SELECT *, NULL FROM incoming
)
SELECT board_id, date, column_name, number AS value,
       CASE WHEN number IS NULL THEN cell END AS other_text
FROM (SELECT DISTINCT board_id, date FROM cells)
JOIN (SELECT board_id, column_name FROM in_files
      UNION SELECT board_id, column_name FROM incoming) USING (board_id)
LEFT JOIN cells USING (board_id, date, column_name)
WHERE column_name <> 'date'
