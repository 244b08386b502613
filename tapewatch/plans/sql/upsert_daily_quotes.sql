SELECT stock, trade_date, open_price, high_price, low_price, close_price, adj_close, volume,
       CASE WHEN line_id IS NULL THEN 'archive' ELSE 'delivery' END AS source
FROM (SELECT * FROM valid_ticks UNION ALL BY NAME SELECT * FROM quotes)
QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY line_id DESC NULLS LAST, tick_id DESC) = 1
