SELECT *, min(low) OVER earlier AS best_low, max(high) OVER earlier AS best_high,
       max(volume_sum) OVER earlier AS best_volume,
       record_id = max(record_id) OVER (PARTITION BY record_key) AS is_current
FROM (SELECT DISTINCT record_id, record_key, low, high, volume_sum FROM monthly_values)
WHERE COLUMNS(*) IS NOT NULL
WINDOW earlier AS (PARTITION BY record_key ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY low > best_low OR high < best_high OR volume_sum < best_volume
