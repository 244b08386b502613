SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, count(*) AS tick_count,
       avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum,
       CASE WHEN count(tick_id) = 0 THEN 'inserted' WHEN count(line_id) = 0 THEN 'unchanged'
            ELSE 'updated' END AS change
FROM (SELECT * FROM valid_ticks UNION ALL BY NAME SELECT * FROM quotes)
GROUP BY ALL
