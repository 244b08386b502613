SELECT year, month, stock, stock_name, tick_count, close_avg, low, high, volume_sum
FROM stock_months JOIN names USING (stock)
