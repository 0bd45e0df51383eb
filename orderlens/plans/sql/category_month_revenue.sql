WITH o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
i_clean AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items
  WHERE order_id IS NOT NULL),
o_net AS (SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net_amount FROM o_clean),
owi AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, o.total_amount, o.discount_pct, o.net_amount,
         i.item_id, i.product_id, i.quantity, i.unit_price, i.category
  FROM o_net o JOIN i_clean i ON o.order_id = i.order_id),
cmr AS (
  SELECT strftime(order_date, '%Y-%m') AS month, category, SUM(net_amount) AS category_revenue_per_month
  FROM owi GROUP BY 1, 2)
SELECT month, category, CAST(category_revenue_per_month AS DOUBLE) AS category_revenue_per_month FROM cmr
