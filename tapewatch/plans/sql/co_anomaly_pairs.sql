SELECT stock_a, stock_b, shared_windows, overlap FROM anomaly_links WHERE stock_a < stock_b
