WITH RECURSIVE reach AS (
    SELECT stock_a AS stock, stock_b AS other FROM anomaly_links
    UNION
    SELECT stock, stock_b FROM reach JOIN anomaly_links ON other = stock_a
)
SELECT stock, min(other) AS group_stock, count(*) AS group_size FROM reach GROUP BY stock
