WITH episodes AS (
    SELECT stock, min(start_date) AS start_date, max(end_date) AS end_date, count(*) AS window_count,
           min(low) AS low, max(high) AS high
    FROM (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY stock ORDER BY start_date) AS episode
          FROM (SELECT *, start_date < lag(end_date) OVER (PARTITION BY stock ORDER BY start_date) AS continues
                FROM anomalies))
    GROUP BY stock, episode
), dated AS (
    SELECT e.*, min(trade_date) FILTER (low_price = low) AS low_date,
           min(trade_date) FILTER (high_price = high) AS high_date
    FROM episodes e JOIN valid_ticks t ON t.stock = e.stock AND trade_date >= start_date AND trade_date < end_date
    GROUP BY ALL
)
SELECT *, CASE WHEN low_date < high_date THEN 'rise' WHEN low_date > high_date THEN 'fall'
               ELSE 'same_day' END AS direction
FROM dated
