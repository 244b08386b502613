-- All columns but record_value, whose JSON layout is free.
SELECT year, month, stock, stock_name, close_avg, low, high, volume_sum, record_key FROM quote_months
