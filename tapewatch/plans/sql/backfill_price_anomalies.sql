SELECT stock, stock_name, start_date, end_date, low, high, high_low_diff FROM anomalies JOIN names USING (stock)
