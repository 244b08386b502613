SELECT stock, (row_number() OVER in_order)::INTEGER AS version_no, stock_name, received_at AS valid_from,
       lead(received_at) OVER in_order AS valid_to
FROM (SELECT * FROM name_lines
      QUALIFY stock_name IS DISTINCT FROM lag(stock_name) OVER (PARTITION BY stock ORDER BY line_id))
WINDOW in_order AS (PARTITION BY stock ORDER BY line_id)
