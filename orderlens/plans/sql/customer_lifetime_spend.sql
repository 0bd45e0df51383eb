WITH c_clean AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier, email
  FROM (SELECT DISTINCT customer_id, signup_date, country, customer_tier, email FROM customers)
  WHERE customer_id IS NOT NULL),
o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
o_net AS (SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net_amount FROM o_clean),
spend AS (SELECT customer_id, SUM(net_amount) AS lifetime_net_spend FROM o_net GROUP BY customer_id),
cls AS (
  SELECT c.*, COALESCE(s.lifetime_net_spend, 0) AS lifetime_net_spend
  FROM c_clean c LEFT JOIN spend s ON c.customer_id = s.customer_id)
SELECT customer_id, signup_date, country, customer_tier, email, CAST(lifetime_net_spend AS DOUBLE) AS lifetime_net_spend FROM cls
