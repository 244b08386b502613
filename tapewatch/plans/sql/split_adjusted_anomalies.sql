SELECT *, CASE WHEN printed_diff > 0.4 AND adjusted_diff > 0.4 THEN 'both'
               WHEN printed_diff > 0.4 THEN 'printed_only' ELSE 'adjusted_only' END AS verdict
FROM (
    SELECT stock, start_date, start_date + 3 AS end_date,
           (max(high_price) - min(low_price)) / nullif(max(high_price), 0) AS printed_diff,
           (max(high_price * factor) - min(low_price * factor)) / nullif(max(high_price * factor), 0) AS adjusted_diff
    FROM (SELECT *, adj_close / close_price AS factor, trade_date - unnest([0, 1, 2]) AS start_date
          FROM valid_ticks WHERE close_price > 0 AND adj_close > 0)
    WHERE start_date >= DATE '1960-01-01'
    GROUP BY stock, start_date
)
WHERE printed_diff > 0.4 OR adjusted_diff > 0.4
