SELECT stock, start_date, start_date + 3 AS end_date, min(low_price) AS low, max(high_price) AS high,
       (max(high_price) - min(low_price)) / nullif(max(high_price), 0) AS high_low_diff
FROM (SELECT *, trade_date - unnest([0, 1, 2]) AS start_date
      FROM (SELECT *, max(trade_date) OVER (ORDER BY tick_id) AS stream_date, max(trade_date) OVER () AS last_date
            FROM valid_ticks))
WHERE start_date >= DATE '1960-01-01' AND start_date + 3 + 7 > stream_date AND start_date + 3 + 7 <= last_date
GROUP BY stock, start_date
HAVING high_low_diff > 0.4
