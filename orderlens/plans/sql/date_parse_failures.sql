SELECT 'customers' AS table_name, 'signup_date' AS column_name, signup_date AS raw_value, COUNT(*) AS n_rows FROM customers WHERE signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END) IS NULL GROUP BY signup_date
UNION ALL SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, order_date AS raw_value, COUNT(*) AS n_rows FROM shop_orders WHERE order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END) IS NULL GROUP BY order_date
UNION ALL SELECT 'order_returns' AS table_name, 'return_date' AS column_name, return_date AS raw_value, COUNT(*) AS n_rows FROM order_returns WHERE return_date IS NOT NULL AND (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END) IS NULL GROUP BY return_date
