SELECT tick_id, stock, stock_name, trade_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM valid_ticks JOIN names USING (stock)
