-- uses: runs, spot_page_extract
WITH offers AS (
    SELECT fx_id AS series_id, run_id,
           (SELECT price
            FROM spot_page_extract s
            WHERE s.feed = 'fx_spot' AND s.series_id = fx_id AND s.run_id = runs.run_id) AS spot,
           (SELECT arg_max_null(close_price, (bar_date, bar_id))
            FROM market_bars b
            WHERE b.series_id = fx_id AND b.run_id = runs.run_id
              AND bar_date BETWEEN run_day - 4 AND run_day) AS last_close
    FROM (SELECT DISTINCT fx_id FROM boards WHERE fx_id IS NOT NULL)
    JOIN runs ON run_mode = 'daily'
)
SELECT series_id, run_id,
       coalesce(spot, CASE WHEN isfinite(last_close) THEN last_close END) AS fx_rate,
       CASE WHEN spot IS NOT NULL THEN 'spot' WHEN isfinite(last_close) THEN 'close' ELSE 'none' END
           AS origin
FROM offers
