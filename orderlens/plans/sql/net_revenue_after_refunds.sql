-- Monthly net revenue of current orders less refunds against them.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
rc AS (
  SELECT return_id, order_id, CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)
  WHERE order_id IS NOT NULL),
m AS (SELECT strftime(order_date, '%Y-%m') AS month, order_id, net FROM co WHERE order_date IS NOT NULL),
rev AS (SELECT month, SUM(net) AS net_revenue FROM m GROUP BY month),
ref AS (SELECT m.month, SUM(CAST(r.refund_amount AS DECIMAL(18,2))) AS refunds FROM rc r JOIN m ON r.order_id = m.order_id GROUP BY m.month)
SELECT rev.month, CAST(rev.net_revenue AS DOUBLE) AS net_revenue, CAST(COALESCE(ref.refunds, 0) AS DOUBLE) AS refunds,
       CAST(COALESCE(rev.net_revenue, 0) - COALESCE(ref.refunds, 0) AS DOUBLE) AS net_after_refunds
FROM rev LEFT JOIN ref ON rev.month = ref.month
