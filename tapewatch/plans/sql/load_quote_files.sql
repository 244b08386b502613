SELECT line_id, feed_id, trade_date, open_price, high_price, low_price, close_price, adj_close, volume, stock
FROM quotes
