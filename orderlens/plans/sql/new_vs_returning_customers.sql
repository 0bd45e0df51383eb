-- New and returning ordering customers per month.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
d AS (SELECT customer_id, strftime(order_date, '%Y-%m') AS month FROM co WHERE order_date IS NOT NULL),
f AS (SELECT customer_id, MIN(month) AS first_month FROM d GROUP BY customer_id)
SELECT d.month, COUNT(DISTINCT d.customer_id) AS n_customers,
       COUNT(DISTINCT d.customer_id) FILTER (WHERE d.month = f.first_month) AS n_new,
       COUNT(DISTINCT d.customer_id) - COUNT(DISTINCT d.customer_id) FILTER (WHERE d.month = f.first_month) AS n_returning
FROM d JOIN f ON d.customer_id = f.customer_id GROUP BY d.month
