SELECT record_key, record_id, year, month, stock, stock_name, close_avg, low, high, volume_sum FROM monthly_documents
