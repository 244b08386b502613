-- All columns but record_value, whose JSON layout is free.
WITH listed AS (
    SELECT q.*, stock_name, date_trunc('month', received_at) AS period
    FROM quotes q JOIN names USING (stock) JOIN quote_lines USING (line_id)
),
watermarks AS (
    SELECT period, max(max(trade_date)) OVER (ORDER BY period ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM listed GROUP BY period
)
SELECT stock, stock_name, start_date, start_date + 3 AS end_date, min(low_price) AS low, max(high_price) AS high,
       (max(high_price) - min(low_price)) / nullif(max(high_price), 0) AS high_low_diff,
       concat_ws(';', stock, stock_name, start_date, start_date + 3) AS record_key
FROM (SELECT *, trade_date - unnest([0, 1, 2]) AS start_date FROM listed JOIN watermarks USING (period))
WHERE start_date >= DATE '1960-01-01' AND (mark IS NULL OR start_date + 3 > mark)
GROUP BY stock, stock_name, start_date
HAVING high_low_diff > 0.4 AND NOT isnan(high_low_diff)
