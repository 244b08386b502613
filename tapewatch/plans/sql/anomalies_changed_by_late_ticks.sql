SELECT *, CASE WHEN (stream_high - stream_low) / nullif(stream_high, 0) > 0.4 THEN 'understated'
               ELSE 'missed' END AS effect
FROM (
    SELECT stock, start_date, min(low_price) AS low, max(high_price) AS high,
           min(low_price) FILTER (end_date > stream_date) AS stream_low,
           max(high_price) FILTER (end_date > stream_date) AS stream_high
    FROM tick_windows GROUP BY stock, start_date
)
WHERE (high - low) / nullif(high, 0) > 0.4 AND (stream_low IS DISTINCT FROM low OR stream_high IS DISTINCT FROM high)
