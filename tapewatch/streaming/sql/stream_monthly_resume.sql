SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, count(*) AS close_count,
       sum(close_price) AS close_sum, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum
FROM valid_ticks GROUP BY ALL
