SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, stock_name,
       count(*) AS tick_count, avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high,
       sum(volume) AS volume_sum
FROM ticks_named_at_arrival GROUP BY ALL
