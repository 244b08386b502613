WITH RECURSIVE passes AS (
    SELECT stock, list((high - low) / high) AS kept, count(*) AS days
    FROM stock_days WHERE high > 0 AND high >= low GROUP BY stock
    UNION ALL
    SELECT stock, [value FOR value IN kept IF value <= bound], days
    FROM (SELECT *, list_avg(kept) + 3 * list_stddev_samp(kept) AS bound FROM passes)
    WHERE list_max(kept) > bound AND list_max(kept) > list_min(kept)
)
SELECT stock, len(kept) AS kept_days, days - len(kept) AS removed_days, list_avg(kept) AS range_mean,
       list_stddev_samp(kept) AS range_deviation
FROM passes
QUALIFY row_number() OVER (PARTITION BY stock ORDER BY len(kept)) = 1
