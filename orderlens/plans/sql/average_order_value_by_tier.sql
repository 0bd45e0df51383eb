-- Average net order value per customer tier and order year.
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
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier, email, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, customer_tier DESC NULLS LAST,
                                     signup_date DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1)
SELECT trim(c.customer_tier) AS customer_tier, CAST(year(o.order_date) AS INTEGER) AS order_year, COUNT(*) AS n_orders,
       CAST(AVG(o.net) AS DOUBLE) AS avg_net_amount
FROM co o JOIN cc c ON o.customer_id = c.customer_id WHERE o.order_date IS NOT NULL GROUP BY 1, 2
