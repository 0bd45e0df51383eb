-- Distinct products and lines per current order, by order month.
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
b AS (SELECT order_id, count(*) AS lines, count(DISTINCT product_id) AS products FROM ic GROUP BY 1)
SELECT strftime(o.order_date, '%Y-%m') AS month, count(*) AS n_orders,
  avg(b.products) AS mean_products, percentile_disc(0.5) WITHIN GROUP (ORDER BY b.products) AS median_products,
  avg(b.lines) AS mean_lines, percentile_disc(0.5) WITHIN GROUP (ORDER BY b.lines) AS median_lines
FROM co o JOIN b ON b.order_id = o.order_id WHERE o.order_date IS NOT NULL GROUP BY 1
