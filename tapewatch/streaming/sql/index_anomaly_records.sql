SELECT record_key, record_id, stock, stock_name, start_date, end_date, low, high, high_low_diff FROM anomaly_documents
