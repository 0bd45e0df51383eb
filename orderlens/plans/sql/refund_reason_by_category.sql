-- Returns and refunds per category that their order holds, and reason group.
WITH ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
rc AS (
  SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns WHERE order_id IS NOT NULL),
held AS (SELECT DISTINCT order_id, category FROM ic)
SELECT h.category, CASE WHEN lower(trim(reason)) IN ('arrived_late', 'wrong_item', 'not_as_described', 'defective', 'changed_mind', 'duplicate_order')
            THEN lower(trim(reason))
            WHEN lower(trim(reason)) LIKE 'other:%' THEN 'other'
            ELSE 'unknown' END AS reason_group,
  count(DISTINCT return_id) AS n_returns, coalesce(CAST(sum(CAST(refund_amount AS DECIMAL(18,2))) AS DOUBLE), 0) AS refund_total
FROM rc JOIN held h ON h.order_id = rc.order_id GROUP BY 1, 2
