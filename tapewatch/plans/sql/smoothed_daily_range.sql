SELECT stock, trade_date, day_range,
       list_reduce(list(day_range) OVER (PARTITION BY stock ORDER BY trade_date),
                   lambda previous, value: 0.1 * value + 0.9 * previous) AS smoothed
FROM (SELECT *, (high - low) / high AS day_range FROM stock_days WHERE high > 0 AND high >= low)
