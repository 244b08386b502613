WITH RECURSIVE links AS (
    SELECT DISTINCT a.stock AS stock_a, b.stock AS stock_b
    FROM name_lines a JOIN name_lines b USING (given_name) WHERE replace(given_name, ' ', '') <> ''
), reach AS (
    SELECT stock, stock AS other FROM names
    UNION
    SELECT stock, stock_b FROM reach JOIN links ON other = stock_a
)
SELECT stock, min(other) AS group_stock, count(*) AS group_size FROM reach GROUP BY stock
