SELECT trade_date, count(*) FILTER (adj_close > previous_close) AS rising,
       count(*) FILTER (adj_close < previous_close) AS falling,
       count(*) FILTER (adj_close = previous_close) AS unchanged,
       median(adj_close / previous_close) AS median_ratio
FROM closes WHERE previous_close IS NOT NULL GROUP BY trade_date
