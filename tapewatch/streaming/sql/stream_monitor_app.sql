SELECT 'aggregated' AS topic, record_key, min(low) AS low, max(high) AS high FROM quote_months GROUP BY record_key
UNION ALL
SELECT 'anomaly-stocks', record_key, min(low), max(high) FROM quote_anomalies GROUP BY record_key
