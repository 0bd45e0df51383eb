WITH o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
r_clean AS (
  SELECT return_id, order_id, CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)
  WHERE order_id IS NOT NULL)
SELECT r.return_id, r.order_id, r.return_date, o.order_date, CAST(date_diff('day', r.return_date, o.order_date) AS INTEGER) AS days_before
FROM r_clean r JOIN o_clean o ON r.order_id = o.order_id
WHERE r.return_date IS NOT NULL AND o.order_date IS NOT NULL AND r.return_date < o.order_date
