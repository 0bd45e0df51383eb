-- Allocated category revenue per month against the same month a year earlier.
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
  FROM ols WHERE customer_id IS NOT NULL AND total_amount IS NOT NULL AND discount_pct IS NOT NULL AND order_date IS NOT NULL),
line_w AS (
  SELECT *, CASE WHEN CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 > 0
              THEN CAST(CAST(quantity AS DECIMAL(38,0)) * CAST(unit_price AS DECIMAL(18,2)) * 100 AS HUGEINT)
              ELSE CAST(0 AS HUGEINT) END AS cents
  FROM ic),
order_w AS (SELECT order_id, SUM(cents) AS w_all, CAST(COUNT(*) AS HUGEINT) AS n_all FROM line_w GROUP BY order_id),
key_w AS (SELECT order_id, category, SUM(cents) AS w, CAST(COUNT(*) AS HUGEINT) AS n FROM line_w GROUP BY order_id, category),
shares AS (
  SELECT o.order_id, o.order_date, o.units, k.category,
         CASE WHEN t.w_all > 0 THEN (o.units * k.w * 1000000) // t.w_all ELSE (o.units * k.n * 1000000) // t.n_all END AS share
  FROM o_net o JOIN key_w k ON o.order_id = k.order_id JOIN order_w t ON o.order_id = t.order_id),
fixed AS (
  SELECT order_date, category,
         share AS a
  FROM shares),
cu AS (SELECT strftime(order_date, '%Y-%m') AS month, category, (SUM(a) + CASE WHEN SUM(a) < 0 THEN -500000 ELSE 500000 END) // 1000000 AS u FROM fixed WHERE category IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER) AS mi FROM cu)
SELECT a.month, a.category, CAST(a.u AS DOUBLE) / 100000000.0 AS revenue, CAST(b.u AS DOUBLE) / 100000000.0 AS prev_year_revenue,
       CASE WHEN b.u IS NULL OR b.u = 0 THEN NULL ELSE CAST(a.u - b.u AS DOUBLE) / CAST(b.u AS DOUBLE) END AS yoy_growth
FROM m a LEFT JOIN m b ON a.category = b.category AND b.mi = a.mi - 12
