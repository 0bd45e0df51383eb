-- Products in classes by the revenue that better ones bring: A below 80% of all, B below 95%, C beyond.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
o_net AS (
  SELECT order_id, order_date,
         CAST(CAST(CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS units
  FROM ols WHERE customer_id IS NOT NULL),
line_w AS (
  SELECT *, CASE WHEN CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 > 0
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 AS HUGEINT)
              ELSE CAST(0 AS HUGEINT) END AS cents
  FROM ic),
order_w AS (SELECT order_id, SUM(cents) AS w_all, CAST(COUNT(*) AS HUGEINT) AS n_all FROM line_w GROUP BY order_id),
key_w AS (SELECT order_id, product_id, SUM(cents) AS w, CAST(COUNT(*) AS HUGEINT) AS n FROM line_w GROUP BY order_id, product_id),
shares AS (
  SELECT o.order_id, o.order_date, o.units, k.product_id,
         CASE WHEN t.w_all > 0 THEN (o.units * k.w * 1000000) // t.w_all ELSE (o.units * k.n * 1000000) // t.n_all END AS share
  FROM o_net o JOIN key_w k ON o.order_id = k.order_id JOIN order_w t ON o.order_id = t.order_id),
p AS (
  SELECT product_id, COUNT(*) AS n_orders, COALESCE((SUM(share) + CASE WHEN SUM(share) < 0 THEN -500000 ELSE 500000 END) // 1000000, 0) AS u
  FROM shares WHERE product_id IS NOT NULL GROUP BY product_id),
g AS (
  SELECT *, COALESCE(SUM(greatest(u, 0)) OVER (ORDER BY u DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0) AS ahead,
         SUM(greatest(u, 0)) OVER () AS total
  FROM p)
SELECT product_id, n_orders, CAST(u AS DOUBLE) / 100000000.0 AS revenue,
       CASE WHEN u <= 0 THEN 'C' WHEN 100 * ahead < 80 * total THEN 'A' WHEN 100 * ahead < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM g
