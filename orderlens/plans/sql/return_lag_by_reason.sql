-- Days from order to return per reason group.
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
p AS (SELECT CASE WHEN lower(trim(reason)) IN ('arrived_late', 'wrong_item', 'not_as_described', 'defective', 'changed_mind', 'duplicate_order')
            THEN lower(trim(reason))
            WHEN lower(trim(reason)) LIKE 'other:%' THEN 'other'
            ELSE 'unknown' END AS reason_group, CAST(r.return_date - o.order_date AS INTEGER) AS lag
  FROM rc r JOIN co o ON r.order_id = o.order_id WHERE r.return_date IS NOT NULL AND o.order_date IS NOT NULL),
ranked AS (SELECT reason_group, lag, row_number() OVER (PARTITION BY reason_group ORDER BY lag) AS pos,
                 COUNT(*) OVER (PARTITION BY reason_group) AS n FROM p)
SELECT reason_group, COUNT(*) AS n_returns, MIN(lag) AS min_lag, MAX(lag) AS max_lag, AVG(lag) AS avg_lag,
       MIN(lag) FILTER (WHERE 2 * pos >= n) AS median_lag
FROM ranked GROUP BY reason_group
