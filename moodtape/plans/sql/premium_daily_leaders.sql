-- uses: coin_premiums
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY abs(premium_percent) DESC, board_id))::INT
           AS place,
       board_id, premium_percent, count(*) OVER (PARTITION BY date) AS boards_quoted
FROM (SELECT *, round_even(premium * 100, 0) / 100 + 0 AS premium_percent FROM coin_premiums)
QUALIFY place <= 10
