WITH priced AS (
    SELECT * FROM valid_ticks WHERE close_price > 0 AND adj_close > 0
    QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY tick_id DESC) = 1
),
days AS (
    SELECT stock, trade_date
    FROM (SELECT stock, min(trade_date) AS first_day, max(trade_date) AS last_day FROM priced GROUP BY stock)
    JOIN (SELECT DISTINCT trade_date FROM priced) ON trade_date BETWEEN first_day AND last_day
)
SELECT d.stock, d.trade_date, q.trade_date AS quote_date,
       if(quote_date = d.trade_date, open_price * adj_close / close_price, adj_close) AS adj_open,
       if(quote_date = d.trade_date, high_price * adj_close / close_price, adj_close) AS adj_high,
       if(quote_date = d.trade_date, low_price * adj_close / close_price, adj_close) AS adj_low,
       adj_close, if(quote_date = d.trade_date, volume, 0) AS volume
FROM days d ASOF JOIN priced q ON d.stock = q.stock AND d.trade_date >= q.trade_date
