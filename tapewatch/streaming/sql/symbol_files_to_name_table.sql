SELECT stock, arg_max(stock_name, line_id) AS stock_name, max(line_id) AS line_id FROM name_lines GROUP BY stock
