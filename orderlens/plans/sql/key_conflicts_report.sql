SELECT 'customers' AS table_name, customer_id AS key_value, COUNT(*) AS n_versions FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM customers) WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING COUNT(*) > 1
UNION ALL SELECT 'shop_orders' AS table_name, order_id AS key_value, COUNT(*) AS n_versions FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders) WHERE order_id IS NOT NULL GROUP BY order_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_items' AS table_name, item_id AS key_value, COUNT(*) AS n_versions FROM (SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items) WHERE item_id IS NOT NULL GROUP BY item_id HAVING COUNT(*) > 1
UNION ALL SELECT 'order_returns' AS table_name, return_id AS key_value, COUNT(*) AS n_versions FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns) WHERE return_id IS NOT NULL GROUP BY return_id HAVING COUNT(*) > 1
