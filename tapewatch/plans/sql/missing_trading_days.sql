WITH neighbours AS (
    SELECT stock, trade_date, lead(trade_date) OVER (PARTITION BY stock ORDER BY trade_date) AS next_date
    FROM stock_days
)
SELECT stock, min(market.trade_date) AS first_missing, max(market.trade_date) AS last_missing, count(*) AS missing_days
FROM neighbours JOIN (SELECT DISTINCT trade_date FROM valid_ticks) market
  ON market.trade_date > neighbours.trade_date AND market.trade_date < next_date
GROUP BY stock, next_date
