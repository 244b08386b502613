WITH ratios AS (
    SELECT stock, trade_date, adj_close / close_price AS factor,
           factor / lag(factor) OVER (PARTITION BY stock ORDER BY trade_date) AS ratio,
           ratio >= 1.2 OR ratio * 1.2 <= 1 AS shifts
    FROM daily_quotes WHERE close_price > 0 AND adj_close > 0
)
SELECT stock, trade_date, ratio, if(ratio > 1, 'split', 'reverse_split') AS kind
FROM ratios WINDOW w AS (PARTITION BY stock ORDER BY trade_date)
QUALIFY shifts AND NOT lag(shifts) OVER w AND NOT lead(shifts) OVER w
