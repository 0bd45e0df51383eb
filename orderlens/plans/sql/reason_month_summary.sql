-- Returns and refunded money per return month and reason group.
WITH rc AS (
  SELECT return_id, order_id, CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)
  WHERE order_id IS NOT NULL)
SELECT strftime(return_date, '%Y-%m') AS month, CASE WHEN lower(trim(reason)) IN ('arrived_late', 'wrong_item', 'not_as_described', 'defective', 'changed_mind', 'duplicate_order')
            THEN lower(trim(reason))
            WHEN lower(trim(reason)) LIKE 'other:%' THEN 'other'
            ELSE 'unknown' END AS reason_group,
       COUNT(DISTINCT return_id) AS n_returns, CAST(COALESCE(SUM(CAST(refund_amount AS DECIMAL(18,2))), 0) AS DOUBLE) AS refund_total
FROM rc WHERE return_date IS NOT NULL GROUP BY 1, 2
