SELECT CASE WHEN grouping(symbol) = 1 THEN 'market' ELSE 'stock' END AS scope, coalesce(symbol, '') AS stock, period,
       count(*) AS tick_count, avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high,
       sum(volume) AS volume_sum
FROM (SELECT * RENAME (stock AS symbol),
             unnest([strftime(trade_date, '%Y-%m'), strftime(trade_date, '%Y'), 'all']) AS period
      FROM valid_ticks)
GROUP BY GROUPING SETS ((period, symbol), (period))
