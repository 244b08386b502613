SELECT stock, start_date, high_low_diff, base_close, later[1] / nullif(base_close, 0) AS ratio_1,
       later[5] / nullif(base_close, 0) AS ratio_5, later[20] / nullif(base_close, 0) AS ratio_20
FROM (
    SELECT stock, start_date, high_low_diff,
           arg_max(adj_close, trade_date) FILTER (trade_date < end_date) AS base_close,
           list(adj_close ORDER BY trade_date) FILTER (trade_date >= end_date) AS later
    FROM anomalies JOIN daily_quotes USING (stock) GROUP BY ALL
)
