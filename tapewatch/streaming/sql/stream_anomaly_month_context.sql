WITH alerts AS (
    SELECT * FROM (SELECT record_key, record_id, stock, start_date, high_low_diff FROM anomaly_values)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_id DESC) = 1
), months AS (
    SELECT * FROM (SELECT record_key, record_id, stock, year, month, close_avg, volume_sum FROM monthly_values)
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stock, year, month ORDER BY record_id DESC) = 1
)
SELECT a.record_key, a.stock, start_date, high_low_diff, close_avg, volume_sum
FROM alerts a LEFT JOIN months m
  ON m.stock = a.stock AND m.year = strftime(start_date, '%Y') AND m.month = strftime(start_date, '%m')
