-- uses: csv_lines
WITH coin_lines AS (
    SELECT *,
           MAP {'btc': 'price_btc_price', 'eth': 'price_eth_price', 'sol': 'price_sol_price',
                'xrp': 'price_xrp_price', 'crypto_sentiment_value': 'sentiment_value'} AS old_names,
           list_has_any(header, map_values(old_names)) AS rewritten
    FROM csv_lines
    WHERE folder = 'site' AND file_name = 'coin.csv'
),
located AS (
    SELECT *,
           [{'name': wanted,
             'from_end': coalesce(list_position(list_reverse(header), old_names[wanted]),
                                  list_position(list_reverse(header), wanted))}
            FOR wanted IN ['date', 'crypto_sentiment_value', 'btc', 'eth', 'sol', 'xrp']] AS kept
    FROM coin_lines
)
SELECT board_id, line_no,
       array_to_string(
           CASE WHEN rewritten
               THEN [CASE WHEN line_no = 0 THEN k['name'] ELSE cells[-k['from_end']] END
                     FOR k IN kept IF k['from_end'] IS NOT NULL]
               ELSE cells
           END, ',') AS line_text,
       rewritten
FROM located
