SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, stock, trade_date, count(*) AS copies,
       count(DISTINCT file_name) AS file_count, volume * (count(*) - 1) AS extra_volume
FROM quotes GROUP BY line, stock, trade_date, volume HAVING count(*) > 1
