-- Which categories customers buy in the order after one that holds a category.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
held AS (SELECT DISTINCT order_id, category FROM order_items WHERE order_id IS NOT NULL AND category IS NOT NULL),
o AS (
  SELECT order_id, lead(order_id) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS next_id
  FROM ols WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_id IN (SELECT order_id FROM held)),
s AS (SELECT * FROM o WHERE next_id IS NOT NULL),
a AS (SELECT category, COUNT(*) AS n FROM s JOIN held USING (order_id) GROUP BY category),
b AS (SELECT category, COUNT(*) AS n FROM s JOIN held ON held.order_id = next_id GROUP BY category),
p AS (
  SELECT x.category, y.category AS next_category, COUNT(*) AS n_steps
  FROM s JOIN held x ON x.order_id = s.order_id JOIN held y ON y.order_id = s.next_id GROUP BY ALL)
SELECT p.category, p.next_category, n_steps, n_steps / a.n AS share, (n_steps / a.n) / (b.n / (SELECT COUNT(*) FROM s)) AS lift
FROM p JOIN a ON a.category = p.category JOIN b ON b.category = p.next_category
