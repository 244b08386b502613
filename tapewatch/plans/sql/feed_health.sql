WITH delivered AS (
    SELECT t.feed_id, t.received_at::DATE AS received_date, count(*) AS tick_count,
           count(*) - count(v.tick_id) AS invalid_count, max(v.trade_date) FILTER (n.stock IS NOT NULL) AS newest_of_day
    FROM ticks t LEFT JOIN valid_ticks v ON v.tick_id = t.tick_id LEFT JOIN names n ON n.stock = v.stock
    GROUP BY 1, 2
),
days AS (
    SELECT feed_id, received_date, coalesce(tick_count, 0) AS tick_count, coalesce(invalid_count, 0) AS invalid_count,
           max(newest_of_day) OVER (PARTITION BY feed_id ORDER BY received_date) AS newest_date
    FROM delivered
    FULL JOIN (SELECT DISTINCT feed_id, max(received_date) OVER () AS received_date FROM delivered)
    USING (feed_id, received_date)
)
SELECT *, (received_date - lag(received_date) OVER w - sign(tick_count))::INT AS silent_days,
       (newest_date - lag(newest_date) OVER w)::INT AS days_advanced, (received_date - newest_date)::INT AS days_behind
FROM days WINDOW w AS (PARTITION BY feed_id ORDER BY received_date)
