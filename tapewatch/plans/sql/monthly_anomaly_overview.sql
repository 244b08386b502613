SELECT year, month, m.stock, close_avg, volume_sum, count(a.stock) AS anomaly_count, max(high_low_diff) AS worst_diff
FROM stock_months m LEFT JOIN anomalies a
  ON a.stock = m.stock AND year || month BETWEEN strftime(start_date, '%Y%m') AND strftime(end_date - 1, '%Y%m')
GROUP BY ALL
