SELECT (row_number() OVER (ORDER BY year DESC, month DESC, record_key))::INTEGER AS place, * EXCLUDE (record_id)
FROM monthly_documents QUALIFY place <= 5
