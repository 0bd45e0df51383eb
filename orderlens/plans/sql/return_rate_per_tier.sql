WITH c_clean AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier, email
  FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM customers)
  WHERE customer_id IS NOT NULL),
o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
r_clean AS (
  SELECT return_id, order_id, CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)
  WHERE order_id IS NOT NULL),
owc AS (
  SELECT o.customer_id, o.order_id, o.order_date, o.status, o.total_amount, o.discount_pct,
         c.signup_date, c.country, c.customer_tier, c.email
  FROM o_clean o JOIN c_clean c ON o.customer_id = c.customer_id),
rwc AS (
  SELECT r.order_id, r.return_id, r.return_date, r.reason, r.refund_amount, w.customer_id, w.order_date, w.status,
         w.total_amount, w.discount_pct, w.signup_date, w.country, w.customer_tier, w.email
  FROM r_clean r JOIN owc w ON r.order_id = w.order_id)
SELECT r.customer_tier, o.n AS order_count_per_tier, r.n AS return_count_per_tier,
  CAST(r.n AS DOUBLE) / NULLIF(o.n, 0) AS return_rate_per_tier
FROM (SELECT customer_tier, COUNT(return_id) AS n FROM rwc GROUP BY customer_tier) r
JOIN (SELECT customer_tier, COUNT(*) AS n FROM owc GROUP BY customer_tier) o ON r.customer_tier IS NOT DISTINCT FROM o.customer_tier
