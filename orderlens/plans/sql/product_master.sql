-- One category, usual price and number of lines per product.
WITH ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
lines AS (SELECT *, lower(category) AS name FROM ic WHERE product_id IS NOT NULL),
spelling AS (
  SELECT name, category FROM lines WHERE category IS NOT NULL GROUP BY name, category
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category) = 1),
cat AS (
  SELECT product_id, name FROM lines WHERE name IS NOT NULL GROUP BY product_id, name
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, name) = 1),
price AS (
  SELECT product_id, unit_price FROM lines WHERE unit_price > 0 GROUP BY product_id, unit_price
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, unit_price DESC) = 1)
SELECT l.product_id, any_value(s.category) AS category, any_value(p.unit_price) AS usual_price, count(*) AS n_lines
FROM lines l LEFT JOIN cat c ON c.product_id = l.product_id LEFT JOIN spelling s ON s.name = c.name LEFT JOIN price p ON p.product_id = l.product_id
GROUP BY 1
