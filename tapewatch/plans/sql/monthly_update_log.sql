SELECT tick_id, concat_ws(';', strftime(trade_date, '%Y-%m'), stock, stock_name) AS record_key,
       count(*) OVER so_far AS tick_count, avg(close_price) OVER so_far AS close_avg, min(low_price) OVER so_far AS low,
       max(high_price) OVER so_far AS high, sum(volume) OVER so_far AS volume_sum
FROM valid_ticks JOIN names USING (stock)
WINDOW so_far AS (PARTITION BY stock, strftime(trade_date, '%Y-%m') ORDER BY tick_id)
