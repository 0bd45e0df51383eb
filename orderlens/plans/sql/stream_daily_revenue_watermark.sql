WITH firsts AS (
  SELECT order_id, customer_id, order_date, status, total_amount, discount_pct, min(landed_at) AS landed_at
  FROM shop_orders GROUP BY ALL),
o_clean AS (
  SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_day, total_amount, discount_pct, landed_at
  FROM firsts WHERE order_id IS NOT NULL AND customer_id IS NOT NULL)
SELECT order_day, count(*) AS n_orders,
       CAST(sum(CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) / 100) AS DOUBLE) AS net_revenue
FROM o_clean
WHERE order_day IS NOT NULL AND landed_at < CAST(order_day + INTERVAL 31 DAY AS TIMESTAMP)
GROUP BY order_day
