-- All columns but record_value, whose JSON layout is free.
SELECT 'aggregated' AS topic, concat_ws(';', year || '-' || month, stock, stock_name) AS record_key
FROM stock_months JOIN names USING (stock)
UNION ALL
SELECT 'anomaly-stocks', concat_ws(';', stock, stock_name, start_date, end_date) FROM anomalies JOIN names USING (stock)
