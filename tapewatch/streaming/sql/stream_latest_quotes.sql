SELECT stock, stock_name, tick_id, trade_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM valid_ticks JOIN names USING (stock)
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY trade_date DESC, tick_id DESC) = 1
