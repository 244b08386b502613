WITH records AS (
    SELECT 'aggregated' AS topic, record_id, record_key FROM monthly_records
    UNION SELECT 'anomaly-stocks', record_id, record_key FROM anomaly_records
),
usable AS (
    SELECT 'aggregated' AS topic, record_id, concat_ws(';', year || '-' || month, stock, stock_name) AS key_from_value
    FROM monthly_values WHERE COLUMNS(*) IS NOT NULL
    UNION
    SELECT 'anomaly-stocks', record_id, concat_ws(';', split_part(record_key, ';', 1), stock_name, start_date, end_date)
    FROM anomaly_values WHERE COLUMNS(*) IS NOT NULL
)
SELECT topic, record_id, record_key,
       CASE WHEN record_key IS NULL THEN 'no_key' WHEN key_from_value IS NULL THEN 'bad_value'
            ELSE 'key_mismatch' END AS defect
FROM records LEFT JOIN usable USING (topic, record_id)
WHERE key_from_value IS NULL OR key_from_value <> record_key
