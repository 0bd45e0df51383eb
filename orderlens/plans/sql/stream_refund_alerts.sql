WITH latest AS (
  SELECT order_id, arg_max(total_amount, (landed_at, status, order_date, customer_id, total_amount, discount_pct)) AS total_amount,
         arg_max(discount_pct, (landed_at, status, order_date, customer_id, total_amount, discount_pct)) AS discount_pct
  FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id),
nets AS (
  SELECT order_id, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) / 100 AS net
  FROM latest WHERE total_amount IS NOT NULL AND discount_pct IS NOT NULL),
r AS (
  SELECT return_id, order_id, refund_amount, min(landed_at) AS landed_at
  FROM order_returns WHERE order_id IS NOT NULL
  GROUP BY return_id, order_id, return_date, reason, refund_amount)
SELECT r.return_id, r.order_id, r.refund_amount, CAST(n.net AS DOUBLE) AS net_amount, r.landed_at
FROM r JOIN nets n ON r.order_id = n.order_id
WHERE CAST(r.refund_amount AS DECIMAL(18,2)) > n.net
