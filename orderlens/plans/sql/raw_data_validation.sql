-- Faulty rows of all raw tables with their reasons.
SELECT * FROM (
  SELECT 'customers' AS table_name, customer_id AS record_id, n AS n_copies, list_filter([CASE WHEN signup_date IS NOT NULL AND (CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN customer_id IS NULL THEN 'missing_key' END], lambda x: x IS NOT NULL) AS reasons, customer_id IS NULL AS rejected
  FROM (SELECT customer_id, signup_date, country, customer_tier, email, COUNT(*) AS n FROM customers GROUP BY ALL)
  UNION ALL
  SELECT 'shop_orders' AS table_name, order_id AS record_id, n AS n_copies, list_filter([CASE WHEN order_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN (order_id IS NULL OR customer_id IS NULL) THEN 'missing_key' END, CASE WHEN total_amount < 0 THEN 'negative_amount' END, CASE WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) THEN 'unknown_customer' END], lambda x: x IS NOT NULL) AS reasons, (order_id IS NULL OR customer_id IS NULL) AS rejected
  FROM (SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, COUNT(*) AS n FROM shop_orders GROUP BY ALL)
  UNION ALL
  SELECT 'order_items' AS table_name, item_id AS record_id, n AS n_copies, list_filter([CASE WHEN order_id IS NULL THEN 'missing_key' END, CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS reasons, order_id IS NULL AS rejected
  FROM (SELECT item_id, order_id, product_id, quantity, unit_price, category, COUNT(*) AS n FROM order_items GROUP BY ALL)
  UNION ALL
  SELECT 'order_returns' AS table_name, return_id AS record_id, n AS n_copies, list_filter([CASE WHEN return_date IS NOT NULL AND (CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END) IS NULL THEN 'bad_date' END, CASE WHEN order_id IS NULL THEN 'missing_key' END, CASE WHEN refund_amount < 0 THEN 'negative_amount' END, CASE WHEN order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL) THEN 'unknown_order' END], lambda x: x IS NOT NULL) AS reasons, order_id IS NULL AS rejected
  FROM (SELECT return_id, order_id, return_date, reason, refund_amount, COUNT(*) AS n FROM order_returns GROUP BY ALL))
WHERE len(reasons) > 0
