SELECT year, month, (row_number() OVER (PARTITION BY year, month ORDER BY volume_sum DESC, stock))::INTEGER AS place,
       stock, stock_name, volume_sum,
       volume_sum / nullif(sum(volume_sum) OVER (PARTITION BY year, month), 0) AS volume_share
FROM stock_months JOIN names USING (stock)
QUALIFY place <= 10
