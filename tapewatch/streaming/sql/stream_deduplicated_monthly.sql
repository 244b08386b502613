SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, count(*) AS quote_count,
       avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum
FROM (SELECT DISTINCT * EXCLUDE (tick_id, feed_id, received_at) FROM valid_ticks)
GROUP BY ALL
