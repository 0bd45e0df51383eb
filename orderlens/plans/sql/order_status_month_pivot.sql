-- Current orders per order month in each status.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
s AS (SELECT strftime(order_date, '%Y-%m') AS month, lower(trim(status)) AS st FROM co WHERE order_date IS NOT NULL)
SELECT month,
       COUNT(*) FILTER (WHERE st = 'delivered') AS delivered,
       COUNT(*) FILTER (WHERE st = 'shipped') AS shipped,
       COUNT(*) FILTER (WHERE st = 'pending') AS pending,
       COUNT(*) FILTER (WHERE st = 'cancelled') AS cancelled,
       COUNT(*) FILTER (WHERE st = 'returned') AS returned,
       COUNT(*) FILTER (WHERE st IS NULL OR st NOT IN ('delivered', 'shipped', 'pending', 'cancelled', 'returned')) AS other_status,
       COUNT(*) AS n_orders
FROM s GROUP BY month
