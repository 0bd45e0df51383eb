-- Returns that land more than 90 days after their order's date.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT return_id, order_id, min(landed_at) AS landed_at FROM order_returns WHERE order_id IS NOT NULL
  GROUP BY return_id, order_id, return_date, reason, refund_amount)
SELECT r.return_id, r.order_id, o.order_date, r.landed_at, CAST(CAST(r.landed_at AT TIME ZONE 'UTC' AS DATE) - o.order_date AS INTEGER) AS days_after_order
FROM r JOIN ols o ON o.order_id = r.order_id WHERE CAST(r.landed_at AT TIME ZONE 'UTC' AS DATE) - o.order_date > 90
