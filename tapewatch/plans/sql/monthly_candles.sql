SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, count(*) AS trading_days,
       arg_min(open_price, trade_date) AS month_open, arg_max(close_price, trade_date) AS month_close,
       min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum,
       sum(close_price * volume) / nullif(sum(volume), 0) AS weighted_close
FROM daily_quotes GROUP BY ALL
