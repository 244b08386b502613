SELECT tick_id, feed_id, stock, trade_date, start_date, end_date, stream_date
FROM tick_windows WHERE end_date <= stream_date
