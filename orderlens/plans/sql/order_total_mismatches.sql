-- Current orders whose total is not the sum of their lines.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
b AS (
  SELECT order_id, count(*) AS n, sum(quantity * CAST(unit_price AS DECIMAL(18,2))) AS total, count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS unpriced
  FROM ic GROUP BY 1),
d AS (
  SELECT o.order_id, CAST(o.total_amount AS DECIMAL(18,2)) AS total_amount, coalesce(b.total, 0) AS line_total, coalesce(b.n, 0) AS n_lines, coalesce(b.unpriced, 0) AS n_unpriced_lines
  FROM co o LEFT JOIN b ON b.order_id = o.order_id WHERE o.total_amount IS NOT NULL)
SELECT order_id, CAST(total_amount AS DOUBLE) AS total_amount, CAST(line_total AS DOUBLE) AS line_total, CAST(total_amount - line_total AS DOUBLE) AS difference, n_lines, n_unpriced_lines
FROM d WHERE total_amount <> line_total
