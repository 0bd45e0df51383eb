WITH o_clean AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct
  FROM (SELECT DISTINCT order_id, customer_id, order_date, status, total_amount, discount_pct FROM shop_orders)
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
i_clean AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items
  WHERE order_id IS NOT NULL),
o_net AS (
  SELECT row_number() OVER () AS row_id, order_id, order_date,
         CAST(CAST(CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS units
  FROM o_clean
  WHERE order_date IS NOT NULL AND total_amount IS NOT NULL AND discount_pct IS NOT NULL),
line_w AS (
  SELECT order_id, category,
         CASE WHEN CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 > 0
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 AS HUGEINT)
              ELSE CAST(0 AS HUGEINT) END AS cents
  FROM i_clean),
order_w AS (
  SELECT order_id, SUM(cents) AS w_all, CAST(COUNT(*) AS HUGEINT) AS n_all FROM line_w GROUP BY order_id),
cat_w AS (
  SELECT order_id, category, SUM(cents) AS w, CAST(COUNT(*) AS HUGEINT) AS n FROM line_w GROUP BY order_id, category),
shares AS (
  SELECT o.row_id, o.order_date, o.units, c.category,
         CASE WHEN t.w_all > 0 THEN (o.units * c.w * 1000000) // t.w_all ELSE (o.units * c.n * 1000000) // t.n_all END AS share
  FROM o_net o JOIN cat_w c ON o.order_id = c.order_id JOIN order_w t ON o.order_id = t.order_id),
fixed AS (
  SELECT order_date, category,
         share AS a
  FROM shares),
cat AS (SELECT strftime(order_date, '%Y-%m') AS month, category, (SUM(a) + CASE WHEN SUM(a) < 0 THEN -500000 ELSE 500000 END) // 1000000 AS u FROM fixed GROUP BY 1, 2),
mon AS (SELECT month, category, u, SUM(u) OVER (PARTITION BY month) AS mu FROM cat)
SELECT month, category,
  CAST(u AS DOUBLE) / 100000000.0 AS category_revenue_per_month,
  CAST(mu AS DOUBLE) / 100000000.0 AS monthly_total_revenue,
  CAST(u AS DOUBLE) / NULLIF(CAST(mu AS DOUBLE), 0) AS revenue_share
FROM mon
