-- All columns but record_value, whose JSON layout is free.
SELECT stock, stock_name, start_date, end_date, low, high, high_low_diff, record_key FROM quote_anomalies
