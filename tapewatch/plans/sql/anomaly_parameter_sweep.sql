WITH choices AS (
    SELECT window_days, unnest([10, 20, 40, 60]) AS percent FROM unnest([1, 3, 7, 14, 30]) lengths(window_days)
), ranges AS (
    SELECT window_days, stock, (max(high) - min(low)) / nullif(max(high), 0) AS diff
    FROM (SELECT *, trade_date - unnest(range(window_days))::INTEGER AS start_date
          FROM (SELECT *, unnest([1, 3, 7, 14, 30]) AS window_days FROM stock_days))
    WHERE start_date >= DATE '1960-01-01'
    GROUP BY window_days, stock, start_date
)
SELECT window_days, percent, count(stock) AS window_count, count(*) FILTER (diff > percent / 100) AS anomaly_count,
       count(DISTINCT stock) FILTER (diff > percent / 100) AS stock_count
FROM choices LEFT JOIN ranges USING (window_days)
GROUP BY window_days, percent
