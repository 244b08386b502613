WITH keys AS (
    SELECT 'aggregated' AS topic, record_key, count(DISTINCT record_id) AS updates, string_split(record_key, ';') AS f,
           f[2] AS stock, array_to_string(f[3:], ';') AS name, f[1] || '-01' AS start_text,
           strftime(try_cast(start_text AS DATE) + INTERVAL 1 MONTH, '%Y-%m-%d') AS end_text, len(f) >= 3 AS complete
    FROM monthly_records WHERE record_key IS NOT NULL GROUP BY record_key
    UNION ALL
    SELECT 'anomaly-stocks', record_key, count(DISTINCT record_id), string_split(record_key, ';') AS f,
           f[1], array_to_string(f[2:-3], ';'), f[-2], f[-1], len(f) >= 4
    FROM anomaly_records WHERE record_key IS NOT NULL GROUP BY record_key
), checked AS (
    SELECT *, complete AND regexp_full_match(start_text || ';' || end_text, '\d{4}-\d{2}-\d{2};\d{4}-\d{2}-\d{2}')
              AND try_cast(start_text AS DATE) IS NOT NULL AND try_cast(end_text AS DATE) IS NOT NULL AS sound
    FROM keys
)
SELECT topic, record_key, if(sound, stock, NULL) AS stock, if(sound, name, NULL) AS stock_name,
       if(sound, try_cast(start_text AS DATE), NULL) AS start_date,
       if(sound, try_cast(end_text AS DATE), NULL) AS end_date,
       updates
FROM checked
