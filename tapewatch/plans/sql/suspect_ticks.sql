SELECT tick_id, stock, trade_date,
       CASE WHEN trade_date IS NULL OR coalesce(stock, '') = '' OR list_count(numbers) < 6 THEN 'missing'
            WHEN list_bool_or([NOT isfinite(number) OR number < 0 FOR number IN numbers]) THEN 'bad_number'
            WHEN trade_date < DATE '1960-01-01' THEN 'before_1960'
            WHEN least(open_price, high_price, low_price, close_price) = 0 THEN 'zero_price'
            WHEN high_price < low_price THEN 'high_below_low'
            WHEN least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price
                THEN 'outside_range' END AS problem
FROM (SELECT *, [open_price, high_price, low_price, close_price, adj_close, volume] AS numbers FROM ticks)
WHERE problem IS NOT NULL
