SELECT tick_id, stock, trade_date, close_price, stock_name, line_id FROM ticks_named_at_arrival
