-- One profile per current customer.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
cc AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, customer_tier DESC NULLS LAST,
                                     signup_date DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
rc AS (
  SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns WHERE order_id IS NOT NULL),
refunds AS (SELECT order_id, coalesce(sum(CAST(refund_amount AS DECIMAL(18,2))), 0) AS refund FROM rc GROUP BY 1),
orders AS (
  SELECT customer_id, count(*) AS n, sum(net) AS net, min(order_date) AS first_day, max(order_date) AS last_day, count(refund) AS returned, sum(refund) AS refund
  FROM co LEFT JOIN refunds r ON r.order_id = co.order_id GROUP BY 1),
liked AS (
  SELECT o.customer_id, i.category FROM co o JOIN ic i ON i.order_id = o.order_id WHERE i.category IS NOT NULL GROUP BY o.customer_id, i.category
  QUALIFY row_number() OVER (PARTITION BY o.customer_id ORDER BY count(DISTINCT o.order_id) DESC, i.category) = 1)
SELECT c.customer_id, c.signup_date, c.country, c.customer_tier, coalesce(o.n, 0) AS n_orders, coalesce(CAST(o.net AS DOUBLE), 0) AS net_spend,
  o.first_day AS first_order_date, o.last_day AS last_order_date, coalesce(o.returned, 0) AS n_returned_orders,
  coalesce(CAST(o.refund AS DOUBLE), 0) AS refund_total, l.category AS favourite_category
FROM cc c LEFT JOIN orders o ON o.customer_id = c.customer_id LEFT JOIN liked l ON l.customer_id = c.customer_id
