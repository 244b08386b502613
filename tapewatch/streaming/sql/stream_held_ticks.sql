WITH listings AS (
    SELECT stock, stock_name, received_at AS listed_at FROM name_lines
    QUALIFY row_number() OVER (PARTITION BY stock ORDER BY received_at, line_id) = 1
), early AS (
    SELECT *, listed_at <= received_at + INTERVAL 720 HOUR AS released
    FROM valid_ticks LEFT JOIN listings USING (stock) WHERE listed_at IS NULL OR listed_at > received_at
)
SELECT tick_id, stock, trade_date, if(released, 'released', 'expired') AS status,
       if(released, stock_name, NULL) AS stock_name, if(released, listed_at, NULL) AS released_at
FROM early
