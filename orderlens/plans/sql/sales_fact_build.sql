-- Lines of current orders with their share of the order's net, and the customer's tier at the end of the order day.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
cc AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, customer_tier DESC NULLS LAST,
                                     signup_date DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1),
ic AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items WHERE order_id IS NOT NULL),
t AS (
  SELECT DISTINCT customer_id, lower(trim(customer_tier)) AS tier, landed_at
  FROM customers WHERE customer_id IS NOT NULL AND customer_tier IS NOT NULL),
w AS (
  SELECT *, CAST(greatest(coalesce(quantity * CAST(unit_price AS DECIMAL(18,2)) * 100, 0), 0) AS HUGEINT) AS weight FROM ic),
s AS (
  SELECT *, sum(weight) OVER (PARTITION BY order_id) AS total, CAST(count(*) OVER (PARTITION BY order_id) AS HUGEINT) AS n FROM w)
SELECT o.order_id, s.item_id, s.product_id, s.category, s.quantity, o.order_date, o.customer_id, c.country,
  CASE WHEN o.order_date IS NULL THEN NULL ELSE coalesce(
    (SELECT arg_max(t.tier, (t.landed_at, t.tier)) FROM t WHERE t.customer_id = o.customer_id AND t.landed_at < o.order_date + 1),
    (SELECT arg_min(t.tier, (t.landed_at, t.tier)) FROM t WHERE t.customer_id = o.customer_id)) END AS tier_at_order,
  CAST(CAST(CAST(o.net AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * 1000000 * CASE WHEN s.total > 0 THEN s.weight ELSE 1 END
    // CASE WHEN s.total > 0 THEN s.total ELSE s.n END AS DOUBLE) / 100000000000000 AS line_net
FROM co o JOIN s ON o.order_id = s.order_id LEFT JOIN cc c ON c.customer_id = o.customer_id
