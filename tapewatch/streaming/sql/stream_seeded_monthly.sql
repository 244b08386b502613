SELECT concat_ws(';', strftime(trade_date, '%Y-%m'), stock, stock_name) AS record_key, count(*) AS tick_count,
       avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum
FROM (SELECT * FROM valid_ticks UNION ALL BY NAME SELECT * FROM quotes) JOIN names USING (stock)
GROUP BY ALL
