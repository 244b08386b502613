-- The relations that the jobs' statements are written in terms of.
WITH valid_ticks AS (
    SELECT * FROM ticks
    WHERE trade_date >= DATE '1960-01-01' AND stock <> ''
      AND isfinite(open_price) AND isfinite(high_price) AND isfinite(low_price)
      AND isfinite(close_price) AND isfinite(adj_close) AND isfinite(volume)
      AND least(open_price, high_price, low_price, close_price, adj_close, volume) >= 0
),
quotes AS (
    SELECT line_id, feed_id, file_name, line, try_cast(line[:10] AS DATE) AS trade_date,
           try_cast(f[2] AS DOUBLE) AS open_price, try_cast(f[3] AS DOUBLE) AS high_price,
           try_cast(f[4] AS DOUBLE) AS low_price, try_cast(f[5] AS DOUBLE) AS close_price,
           try_cast(f[6] AS DOUBLE) AS adj_close, try_cast(f[7] AS DOUBLE) AS volume, f[8] AS stock
    FROM (SELECT *, string_split(line, ',') AS f FROM quote_lines WHERE line_no > 1)
    WHERE regexp_matches(f[1], '^\d{4}-\d{2}-\d{2}T') AND try_cast(line[:10] AS DATE) >= DATE '1960-01-01'
      AND regexp_full_match(array_to_string(f[2:7], ',') || ',', '(\d+(\.\d+)?,){6}') AND f[8] <> ''
),
name_lines AS (
    SELECT line_id, received_at, f[2] AS stock, f[3] AS given_name,
           coalesce(nullif(f[3], ''), 'Not Found') AS stock_name
    FROM (SELECT *, string_split(line, ',') AS f FROM symbol_lines WHERE line_no > 1)
    WHERE len(f) >= 3 AND f[2] <> ''
),
names AS (
    SELECT stock, arg_max(stock_name, line_id) AS stock_name FROM name_lines GROUP BY stock
),
directory AS (
    SELECT f[2] AS stock, f AS fields
    FROM (
        SELECT line_id,
               [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1)] AS f
        FROM symbol_lines
        WHERE line_no > 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),){6}')
    )
    WHERE f[2] <> ''
    QUALIFY row_number() OVER (PARTITION BY f[2] ORDER BY line_id DESC) = 1
),
daily_quotes AS (
    SELECT * FROM valid_ticks QUALIFY row_number() OVER (PARTITION BY stock, trade_date ORDER BY tick_id DESC) = 1
),
closes AS (
    SELECT stock, trade_date, adj_close, lag(adj_close) OVER (PARTITION BY stock ORDER BY trade_date) AS previous_close
    FROM daily_quotes WHERE adj_close > 0
),
stock_days AS (
    SELECT stock, trade_date, min(low_price) AS low, max(high_price) AS high FROM valid_ticks GROUP BY ALL
),
stock_months AS (
    SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, count(*) AS tick_count,
           avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum
    FROM valid_ticks GROUP BY ALL
),
windows AS (
    SELECT stock, start_date, start_date + 3 AS end_date, min(low_price) AS low, max(high_price) AS high,
           (max(high_price) - min(low_price)) / nullif(max(high_price), 0) AS high_low_diff, count(*) AS tick_count
    FROM (SELECT *, trade_date - unnest([0, 1, 2]) AS start_date FROM valid_ticks)
    WHERE start_date >= DATE '1960-01-01'
    GROUP BY stock, start_date
),
anomalies AS (
    SELECT * EXCLUDE (tick_count) FROM windows WHERE high_low_diff > 0.4
),
anomaly_links AS (
    SELECT a.stock AS stock_a, b.stock AS stock_b, count(*) AS shared_windows,
           count(*) / (a.size + b.size - count(*)) AS overlap
    FROM (SELECT *, count(*) OVER (PARTITION BY stock) AS size FROM anomalies) a
    JOIN (SELECT *, count(*) OVER (PARTITION BY stock) AS size FROM anomalies) b
      ON a.start_date = b.start_date AND a.stock <> b.stock
    GROUP BY a.stock, b.stock, a.size, b.size
    HAVING shared_windows >= 6 AND overlap >= 0.5
),
tick_windows AS (
    SELECT *, start_date + 3 AS end_date
    FROM (
        SELECT *, trade_date - unnest([0, 1, 2]) AS start_date
        FROM (SELECT *, max(trade_date) OVER (PARTITION BY feed_id ORDER BY tick_id) AS stream_date
              FROM valid_ticks JOIN names USING (stock))
    )
    WHERE start_date >= DATE '1960-01-01'
),
quote_months AS (
    SELECT strftime(trade_date, '%Y') AS year, strftime(trade_date, '%m') AS month, stock, stock_name,
           avg(close_price) AS close_avg, min(low_price) AS low, max(high_price) AS high, sum(volume) AS volume_sum,
           concat_ws(';', strftime(trade_date, '%Y-%m'), stock, stock_name) AS record_key
    FROM quotes JOIN names USING (stock) GROUP BY ALL
),
quote_anomalies AS (
    SELECT stock, stock_name, start_date, start_date + 3 AS end_date, min(low_price) AS low, max(high_price) AS high,
           (max(high_price) - min(low_price)) / nullif(max(high_price), 0) AS high_low_diff,
           concat_ws(';', stock, stock_name, start_date, start_date + 3) AS record_key
    FROM (
        SELECT *, trade_date - unnest([0, 1, 2]) AS start_date
        FROM (SELECT *, max(trade_date) OVER (PARTITION BY feed_id ORDER BY line_id) AS stream_date
              FROM quotes JOIN names USING (stock))
    )
    WHERE start_date >= DATE '1960-01-01' AND start_date + 3 > stream_date
    GROUP BY stock, stock_name, start_date
    HAVING high_low_diff > 0.4 AND NOT isnan(high_low_diff)
),
ticks_named_at_arrival AS (
    SELECT t.*, n.stock_name, n.line_id
    FROM valid_ticks t JOIN name_lines n ON t.stock = n.stock AND n.received_at <= t.received_at
    QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY n.received_at DESC, n.line_id DESC) = 1
),
monthly_values AS (
    SELECT record_key, record_id,
           CASE WHEN json_type(doc, '$.year') = 'VARCHAR' THEN doc ->> '$.year' END AS year,
           CASE WHEN json_type(doc, '$.month') = 'VARCHAR' THEN doc ->> '$.month' END AS month,
           CASE WHEN json_type(doc, '$.stock') = 'VARCHAR' THEN doc ->> '$.stock' END AS stock,
           CASE WHEN json_type(doc, '$.stock_name') = 'VARCHAR' THEN doc ->> '$.stock_name' END AS stock_name,
           CASE WHEN json_type(doc, '$.close_avg') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.close_avg')::DOUBLE END AS close_avg,
           CASE WHEN json_type(doc, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.low')::DOUBLE END AS low,
           CASE WHEN json_type(doc, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.high')::DOUBLE END AS high,
           CASE WHEN json_type(doc, '$.volume_sum') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.volume_sum')::DOUBLE END AS volume_sum
    FROM (SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS doc FROM monthly_records)
),
monthly_documents AS (
    SELECT * FROM monthly_values WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_id DESC) = 1
),
anomaly_values AS (
    SELECT record_key, record_id,
           split_part(record_key, ';', 1) AS stock,
           CASE WHEN json_type(doc, '$.stock_name') = 'VARCHAR' THEN doc ->> '$.stock_name' END AS stock_name,
           try_cast(regexp_extract(doc ->> '$.start_date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS start_date,
           try_cast(regexp_extract(doc ->> '$.end_date', '^\d{4}-\d{2}-\d{2}$') AS DATE) AS end_date,
           CASE WHEN json_type(doc, '$.low') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.low')::DOUBLE END AS low,
           CASE WHEN json_type(doc, '$.high') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.high')::DOUBLE END AS high,
           CASE WHEN json_type(doc, '$.high_low_diff') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                THEN (doc ->> '$.high_low_diff')::DOUBLE END AS high_low_diff
    FROM (SELECT *, CASE WHEN json_valid(record_value) THEN record_value END AS doc FROM anomaly_records)
),
anomaly_documents AS (
    SELECT * FROM anomaly_values WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_id DESC) = 1
)
