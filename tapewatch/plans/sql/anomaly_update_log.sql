SELECT *, (high - low) / high AS high_low_diff, tick_id = min(tick_id) OVER (PARTITION BY stock, start_date) AS is_first
FROM (
    SELECT tick_id, stock, start_date, end_date, min(low_price) OVER so_far AS low, max(high_price) OVER so_far AS high
    FROM tick_windows WHERE end_date > stream_date
    WINDOW so_far AS (PARTITION BY stock, start_date ORDER BY tick_id)
)
WHERE (high - low) / nullif(high, 0) > 0.4
