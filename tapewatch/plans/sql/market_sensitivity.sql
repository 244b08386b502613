WITH numbered AS (SELECT *, dense_rank() OVER (ORDER BY trade_date) AS day_no FROM closes),
moves AS (
    SELECT a.stock, ln(a.adj_close / b.adj_close) AS own, avg(own) OVER (PARTITION BY a.day_no) AS market
    FROM numbered a JOIN numbered b ON a.stock = b.stock AND a.day_no = b.day_no + 1
)
SELECT stock, count(*) AS return_count,
       if(least(count(DISTINCT own), count(DISTINCT market)) > 1, regr_slope(own, market), NULL) AS beta,
       if(least(count(DISTINCT own), count(DISTINCT market)) > 1, corr(own, market), NULL) AS correlation
FROM moves GROUP BY stock
