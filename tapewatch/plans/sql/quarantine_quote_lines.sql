SELECT line_id, file_name, line_no, line,
       CASE WHEN line IS NULL OR NOT regexp_matches(line, '^\d{4}-\d{2}-\d{2}T.*,(\d+(\.\d+)?,){6}.+$') THEN 'no_match'
            WHEN try_cast(line[:10] AS DATE) IS NULL THEN 'bad_date'
            WHEN NOT list_bool_and([regexp_full_match(field, '\d+(\.\d+)?') FOR field IN string_split(line, ',')[2:7]])
                THEN 'bad_number'
            WHEN string_split(line, ',')[8] = '' THEN 'empty_stock'
            WHEN try_cast(line[:10] AS DATE) < DATE '1960-01-01' THEN 'before_1960' END AS reason
FROM quote_lines
WHERE line_no > 1 AND reason IS NOT NULL
