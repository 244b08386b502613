SELECT stock, start_date, end_date, low, high, high_low_diff, tick_count FROM windows
