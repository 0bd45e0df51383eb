-- How long orders stay in a status before the next one.
WITH firsts AS (
  SELECT order_id, lower(trim(status)) AS status, min(landed_at) AS begun
  FROM shop_orders WHERE order_id IS NOT NULL AND shop_orders.status IS NOT NULL
  GROUP BY order_id, customer_id, order_date, shop_orders.status, total_amount, discount_pct),
stays AS (
  SELECT * FROM firsts
  QUALIFY lag(status) OVER (PARTITION BY order_id ORDER BY begun, status) IS DISTINCT FROM status),
changes AS (
  SELECT status AS from_status, lead(status) OVER w AS to_status, CAST(floor((epoch_us(lead(begun) OVER w) - epoch_us(begun)) / 86400000000) AS INTEGER) AS days
  FROM stays WINDOW w AS (PARTITION BY order_id ORDER BY begun, status))
SELECT from_status, to_status, count(*) AS n_changes, percentile_disc(0.5) WITHIN GROUP (ORDER BY days) AS median_days, max(days) AS max_days
FROM changes WHERE to_status IS NOT NULL GROUP BY 1, 2
