SELECT stock, coalesce(nullif(fields[3], ''), 'Not Found') AS stock_name, nullif(fields[4], '') AS exchange,
       CASE fields[5] WHEN 'Y' THEN true WHEN 'N' THEN false END AS is_fund,
       CASE WHEN regexp_full_match(fields[6], '[0-9]{1,9}') THEN try_cast(fields[6] AS INTEGER) END AS lot_size,
       contains(fields[3], ',') AS has_comma
FROM directory
