WITH compared AS (
    SELECT *, max(high_price) OVER earlier AS highest, min(low_price) OVER earlier AS lowest FROM valid_ticks
    WINDOW earlier AS (PARTITION BY stock ORDER BY tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT tick_id, 'high' AS kind, stock, trade_date, high_price AS price, highest AS previous_price
FROM compared WHERE high_price > highest
UNION ALL
SELECT tick_id, 'low', stock, trade_date, low_price, lowest FROM compared WHERE low_price < lowest
