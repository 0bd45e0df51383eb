-- Current orders whose status, returns and refunds contradict each other.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
r AS (
  SELECT order_id, COUNT(DISTINCT return_id) AS n, COALESCE(SUM(CAST(refund_amount AS DECIMAL(18,2))), 0) AS refund
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns WHERE order_id IS NOT NULL) GROUP BY order_id),
o AS (
  SELECT ols.order_id, lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS status, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net,
         COALESCE(r.n, 0) AS n, COALESCE(r.refund, 0) AS refund, r.order_id IS NOT NULL AS has_return
  FROM ols LEFT JOIN r ON r.order_id = ols.order_id WHERE customer_id IS NOT NULL),
f AS (
  SELECT *, has_return AND status IS DISTINCT FROM 'returned' AS not_marked_returned,
         NOT has_return AND status IS NOT DISTINCT FROM 'returned' AS return_missing,
         has_return AND COALESCE(refund > net, FALSE) AS over_refunded
  FROM o)
SELECT order_id, status, CAST(net AS DOUBLE) AS net_amount, n AS n_returns, CAST(refund AS DOUBLE) AS refund_total,
       not_marked_returned, return_missing, over_refunded
FROM f WHERE not_marked_returned OR return_missing OR over_refunded
