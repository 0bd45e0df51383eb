WITH o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT * FROM o_clean
