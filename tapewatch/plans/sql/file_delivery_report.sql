SELECT l.file_name, count(*) FILTER (l.line_no > 1) AS line_count, count(n.stock) AS kept,
       count(q.stock) - count(n.stock) AS unlisted, count(*) FILTER (l.line_no > 1 AND q.stock IS NULL) AS rejected,
       min(trade_date) FILTER (n.stock IS NOT NULL) AS first_date,
       max(trade_date) FILTER (n.stock IS NOT NULL) AS last_date
FROM quote_lines l LEFT JOIN quotes q USING (line_id) LEFT JOIN names n ON q.stock = n.stock
GROUP BY l.file_name
