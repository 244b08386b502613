SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month,
       coalesce(nullif(fields[4], ''), 'unknown') AS exchange, count(DISTINCT stock) AS stock_count,
       count(*) AS tick_count, sum(volume) AS volume_sum, sum(close_price * volume) AS turnover
FROM valid_ticks LEFT JOIN directory USING (stock)
GROUP BY ALL
