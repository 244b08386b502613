WITH units AS (
    SELECT *, flatten([CASE WHEN code < 65536 THEN [code] ELSE [55232 + code // 1024, 56320 + code % 1024] END
                       FOR code IN [unicode(line[place + 1])::BIGINT FOR place IN range(length(line))]]) AS units
    FROM quote_lines WHERE line_no > 1 AND line IS NOT NULL
), hashed AS (
    SELECT *, list_reduce(list_prepend(0::BIGINT, units), lambda h, unit: (31 * h + unit) % 4294967296) AS h FROM units
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY file_name, line_no, line_id) - 1 AS record_no,
       (CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END)::VARCHAR AS record_key, line AS record_value
FROM hashed
