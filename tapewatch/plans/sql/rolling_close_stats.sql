SELECT stock, trade_date, adj_close, log_return,
       CASE WHEN count(*) OVER recent = 20 THEN avg(adj_close) OVER recent END AS moving_avg,
       CASE WHEN count(log_return) OVER recent = 20 THEN stddev_samp(log_return) OVER recent END AS volatility
FROM (SELECT *, ln(adj_close / previous_close) AS log_return FROM closes)
WINDOW recent AS (PARTITION BY stock ORDER BY trade_date ROWS 19 PRECEDING)
