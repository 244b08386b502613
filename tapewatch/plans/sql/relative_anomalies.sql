SELECT stock, start_date, end_date, high_low_diff, median(high_low_diff) OVER (PARTITION BY stock) AS usual_diff,
       high_low_diff > 0.4 AS alerted
FROM windows WHERE high_low_diff >= 0
QUALIFY usual_diff > 0 AND high_low_diff > 5 * usual_diff
