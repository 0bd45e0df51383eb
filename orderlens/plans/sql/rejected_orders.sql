SELECT * FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
WHERE order_id IS NULL OR customer_id IS NULL
