-- uses: csv_cells, legend
WITH scores AS (
    SELECT board_id, CASE file_name WHEN 'stock.csv' THEN 'stock' ELSE 'crypto' END AS market,
           TRY_CAST(regexp_extract(cell, '^[+-]?\d+') AS INT) AS score, date_text
    FROM csv_cells
    WHERE folder = 'site' AND score IS NOT NULL
      AND (file_name, column_name) IN (('stock.csv', 'sentiment'), ('coin.csv', 'crypto_sentiment'))
    QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id)
)
SELECT board_id, market, score, date_text, coalesce(label, 'No data') AS label, color
FROM (SELECT board_id, unnest(['stock', 'crypto']) AS market FROM boards)
LEFT JOIN scores USING (board_id, market)
LEFT JOIN legend ON score >= band_from AND score < band_until
