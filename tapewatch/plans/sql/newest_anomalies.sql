SELECT (row_number() OVER (ORDER BY end_date DESC, record_key))::INTEGER AS place, * EXCLUDE (record_id, stock)
FROM anomaly_documents QUALIFY place <= 5
