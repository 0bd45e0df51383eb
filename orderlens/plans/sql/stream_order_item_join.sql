WITH o AS (
  SELECT order_id, min(landed_at) AS landed_at
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
  GROUP BY order_id, customer_id, order_date, status, total_amount, discount_pct),
i AS (
  SELECT order_id, item_id, product_id, min(landed_at) AS landed_at
  FROM order_items WHERE order_id IS NOT NULL
  GROUP BY item_id, order_id, product_id, quantity, unit_price, category)
SELECT o.order_id, i.item_id, i.product_id, o.landed_at AS order_landed_at, i.landed_at AS item_landed_at
FROM o JOIN i ON o.order_id = i.order_id
 AND i.landed_at >= o.landed_at - INTERVAL 1 HOUR AND i.landed_at <= o.landed_at + INTERVAL 7 DAY
