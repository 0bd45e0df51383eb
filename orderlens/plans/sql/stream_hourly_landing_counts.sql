SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders
FROM order_items GROUP BY 1
