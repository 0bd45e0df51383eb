-- Tier versions per customer as validity intervals by arrival time.
WITH t AS (
  SELECT DISTINCT customer_id, lower(trim(customer_tier)) AS tier, landed_at
  FROM customers WHERE customer_id IS NOT NULL AND customer_tier IS NOT NULL),
seq AS (
  SELECT *, lag(tier) OVER (PARTITION BY customer_id ORDER BY landed_at, tier) AS prev_tier FROM t),
starts AS (SELECT customer_id, tier, landed_at FROM seq WHERE prev_tier IS NULL OR prev_tier <> tier)
SELECT customer_id, tier AS customer_tier, landed_at AS valid_from,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, tier) AS valid_to,
       lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at, tier) IS NULL AS is_current
FROM starts
