SELECT 'customers' AS table_name, (SELECT COUNT(*) FROM customers) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email, landed_at FROM customers)) AS n_distinct_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM customers)) AS n_distinct_content, (SELECT COUNT(DISTINCT customer_id) FROM customers) AS n_distinct_ids
UNION ALL SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct, landed_at FROM shop_orders)) AS n_distinct_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)) AS n_distinct_content, (SELECT COUNT(DISTINCT order_id) FROM shop_orders) AS n_distinct_ids
UNION ALL SELECT 'order_items' AS table_name, (SELECT COUNT(*) FROM order_items) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category, landed_at FROM order_items)) AS n_distinct_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items)) AS n_distinct_content, (SELECT COUNT(DISTINCT item_id) FROM order_items) AS n_distinct_ids
UNION ALL SELECT 'order_returns' AS table_name, (SELECT COUNT(*) FROM order_returns) AS n_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount, landed_at FROM order_returns)) AS n_distinct_rows, (SELECT COUNT(*) FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)) AS n_distinct_content, (SELECT COUNT(DISTINCT return_id) FROM order_returns) AS n_distinct_ids
