WITH spans AS (
    SELECT d.stock, d.trade_date, min(e.low) AS low, max(e.high) AS high, count(*) AS days,
           arg_min(e.trade_date, (-e.high, e.trade_date)) AS high_date
    FROM stock_days d
    JOIN stock_days e ON e.stock = d.stock AND e.trade_date BETWEEN d.trade_date - 364 AND d.trade_date
    GROUP BY d.stock, d.trade_date
)
SELECT stock, trade_date, low, high, (high - low) / nullif(high, 0) AS high_low_diff, high_date,
       high_date = trade_date AND days > 1 AS is_new_high
FROM spans
