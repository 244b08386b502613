WITH months AS (SELECT *, year::INTEGER * 12 + month::INTEGER AS month_no FROM stock_months)
SELECT m.year, m.month, m.stock, m.close_avg, m.volume_sum,
       m.close_avg / nullif(p.close_avg, 0) AS close_ratio, m.volume_sum / nullif(p.volume_sum, 0) AS volume_ratio,
       m.close_avg / nullif(y.close_avg, 0) AS close_year_ratio,
       m.volume_sum / nullif(y.volume_sum, 0) AS volume_year_ratio
FROM months m
LEFT JOIN months p ON p.stock = m.stock AND p.month_no = m.month_no - 1
LEFT JOIN months y ON y.stock = m.stock AND y.month_no = m.month_no - 12
