-- Customer ids connected through shared email addresses.
WITH RECURSIVE e AS (SELECT DISTINCT customer_id, lower(trim(email)) AS em FROM customers
  WHERE customer_id IS NOT NULL AND email IS NOT NULL AND trim(email) <> ''),
link AS (SELECT DISTINCT x.customer_id AS a, y.customer_id AS b FROM e x JOIN e y ON x.em = y.em),
reach(a, b) AS (SELECT a, b FROM link UNION SELECT r.a, l.b FROM reach r JOIN link l ON r.b = l.a),
cl AS (SELECT a AS customer_id, MIN(b) AS cluster_id FROM reach GROUP BY a)
SELECT customer_id, cluster_id, COUNT(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cl
