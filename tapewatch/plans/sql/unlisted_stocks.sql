WITH spellings AS (
    SELECT stock, translate(regexp_replace(stock, '^ +| +$', '', 'g'),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS tidied
    FROM (SELECT stock FROM valid_ticks UNION SELECT stock FROM names)
), likely AS (
    SELECT tidied, min(stock) AS likely_stock FROM spellings JOIN names USING (stock) GROUP BY tidied
)
SELECT stock, count(*) AS tick_count, sum(volume) AS volume_sum, min(trade_date) AS first_date,
       max(trade_date) AS last_date, likely_stock
FROM valid_ticks JOIN spellings USING (stock) LEFT JOIN likely USING (tidied)
WHERE stock NOT IN (SELECT stock FROM names)
GROUP BY stock, likely_stock
