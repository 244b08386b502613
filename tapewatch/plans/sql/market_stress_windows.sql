SELECT start_date, end_date, count(*) AS stock_count, count(*) FILTER (high_low_diff > 0.4) AS anomaly_count,
       anomaly_count / stock_count AS anomaly_share,
       first(stock ORDER BY high_low_diff DESC, stock) FILTER (high_low_diff > 0.4) AS worst_stock,
       max(high_low_diff) FILTER (high_low_diff > 0.4) AS worst_diff
FROM windows GROUP BY start_date, end_date
