-- Customers whose time since their last order is over three of their usual gaps.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
days AS (SELECT DISTINCT customer_id, order_date FROM co WHERE order_date IS NOT NULL),
gaps AS (SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap FROM days),
c AS (
  SELECT customer_id, count(*) AS n_order_days, max(order_date) AS last_order_date,
    CAST(percentile_disc(0.5) WITHIN GROUP (ORDER BY gap) AS INTEGER) AS usual_gap_days,
    CAST((SELECT max(order_date) FROM days) - max(order_date) AS INTEGER) AS current_gap_days
  FROM gaps GROUP BY 1)
SELECT * FROM c WHERE n_order_days > 1 AND current_gap_days > 3 * usual_gap_days
