SELECT 'customers' AS table_name, 'customer_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE customer_id = '') AS n_empty FROM customers
UNION ALL SELECT 'customers' AS table_name, 'signup_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE signup_date IS NULL) AS n_null, COUNT(*) FILTER (WHERE signup_date = '') AS n_empty FROM customers
UNION ALL SELECT 'customers' AS table_name, 'country' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE country IS NULL) AS n_null, COUNT(*) FILTER (WHERE country = '') AS n_empty FROM customers
UNION ALL SELECT 'customers' AS table_name, 'customer_tier' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_tier IS NULL) AS n_null, COUNT(*) FILTER (WHERE customer_tier = '') AS n_empty FROM customers
UNION ALL SELECT 'customers' AS table_name, 'email' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE email IS NULL) AS n_null, COUNT(*) FILTER (WHERE email = '') AS n_empty FROM customers
UNION ALL SELECT 'customers' AS table_name, 'landed_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE landed_at IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM customers
UNION ALL SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE order_id = '') AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE customer_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE customer_id = '') AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'order_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_date IS NULL) AS n_null, COUNT(*) FILTER (WHERE order_date = '') AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'status' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE status IS NULL) AS n_null, COUNT(*) FILTER (WHERE status = '') AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'total_amount' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE total_amount IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'discount_pct' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE discount_pct IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM shop_orders
UNION ALL SELECT 'shop_orders' AS table_name, 'landed_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE landed_at IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM shop_orders
UNION ALL SELECT 'order_items' AS table_name, 'item_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE item_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE item_id = '') AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'order_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE order_id = '') AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'product_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE product_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE product_id = '') AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'quantity' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE quantity IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'unit_price' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE unit_price IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'category' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE category IS NULL) AS n_null, COUNT(*) FILTER (WHERE category = '') AS n_empty FROM order_items
UNION ALL SELECT 'order_items' AS table_name, 'landed_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE landed_at IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM order_items
UNION ALL SELECT 'order_returns' AS table_name, 'return_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE return_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE return_id = '') AS n_empty FROM order_returns
UNION ALL SELECT 'order_returns' AS table_name, 'order_id' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE order_id IS NULL) AS n_null, COUNT(*) FILTER (WHERE order_id = '') AS n_empty FROM order_returns
UNION ALL SELECT 'order_returns' AS table_name, 'return_date' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE return_date IS NULL) AS n_null, COUNT(*) FILTER (WHERE return_date = '') AS n_empty FROM order_returns
UNION ALL SELECT 'order_returns' AS table_name, 'reason' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE reason IS NULL) AS n_null, COUNT(*) FILTER (WHERE reason = '') AS n_empty FROM order_returns
UNION ALL SELECT 'order_returns' AS table_name, 'refund_amount' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE refund_amount IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM order_returns
UNION ALL SELECT 'order_returns' AS table_name, 'landed_at' AS column_name, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE landed_at IS NULL) AS n_null, CAST(NULL AS BIGINT) AS n_empty FROM order_returns
