WITH troughs AS (
    SELECT stock, trade_date AS trough, peak, (peak - adj_close) / peak AS drawdown
    FROM (SELECT *, max(adj_close) OVER (PARTITION BY stock ORDER BY trade_date) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY stock ORDER BY drawdown DESC, trade_date) = 1
)
SELECT stock, drawdown, min(trade_date) FILTER (drawdown > 0 AND adj_close = peak) AS peak_date,
       min(trough) FILTER (drawdown > 0) AS trough_date,
       min(trade_date) FILTER (drawdown > 0 AND trade_date > trough AND adj_close >= peak) AS recovery_date
FROM troughs JOIN closes USING (stock)
GROUP BY stock, drawdown
