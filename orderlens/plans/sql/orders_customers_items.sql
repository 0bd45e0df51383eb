WITH c_clean AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier, email
  FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM customers)
  WHERE customer_id IS NOT NULL),
o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
i_clean AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items
  WHERE order_id IS NOT NULL),
owc AS (
  SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total_amount, o.discount_pct,
         c.signup_date, c.country, c.customer_tier, c.email
  FROM o_clean o JOIN c_clean c ON o.customer_id = c.customer_id)
SELECT w.order_id, w.customer_id, w.order_date, w.status, w.total_amount, w.discount_pct,
  w.signup_date, w.country, w.customer_tier, w.email, i.item_id, i.product_id, i.quantity, i.unit_price, i.category
FROM owc w JOIN i_clean i ON w.order_id = i.order_id
