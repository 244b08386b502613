SELECT a.stock, a.start_date, a.end_date, a.high_low_diff,
       (max(t.high_price) - min(t.low_price)) / max(t.high_price) AS sound_diff
FROM anomalies a LEFT JOIN (
    SELECT * FROM valid_ticks
    WHERE low_price > 0 AND high_price <= 10 * low_price
      AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
) t ON t.stock = a.stock AND t.trade_date >= a.start_date AND t.trade_date < a.end_date
GROUP BY ALL HAVING sound_diff IS NULL OR sound_diff <= 0.4
