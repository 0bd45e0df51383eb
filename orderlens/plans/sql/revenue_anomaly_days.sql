-- Days on which a country's revenue is above three times, or below a third of, the usual one on that weekday.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
c AS (
  SELECT customer_id, arg_max(struct_pack(country := country), (landed_at, customer_tier IS NOT NULL, customer_tier, signup_date IS NOT NULL, signup_date,
         country IS NOT NULL, country, email IS NOT NULL, email)).country AS country
  FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id),
o AS (SELECT country, order_date AS day, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net FROM ols JOIN c USING (customer_id) WHERE order_date IS NOT NULL),
rev AS (SELECT country, day, COALESCE(SUM(net), 0) AS revenue FROM o GROUP BY ALL),
days AS (SELECT CAST(unnest(generate_series((SELECT MIN(day) FROM o), (SELECT MAX(day) FROM o), INTERVAL 1 DAY)) AS DATE) AS day),
dense AS (
  SELECT k.country, days.day, COALESCE(rev.revenue, 0) AS revenue
  FROM (SELECT DISTINCT country FROM o) k CROSS JOIN days
  LEFT JOIN rev ON rev.country IS NOT DISTINCT FROM k.country AND rev.day = days.day),
past AS (
  SELECT *, list(revenue) OVER (PARTITION BY country, dayofweek(day) ORDER BY day ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS seen FROM dense),
u AS (SELECT *, list_sort(list_concat(COALESCE(seen, []), list_transform(range(8 - COALESCE(len(seen), 0)), lambda x: 0)))[4] AS usual FROM past)
SELECT country, day, CAST(revenue AS DOUBLE) AS revenue, CAST(usual AS DOUBLE) AS usual_revenue,
       CASE WHEN revenue > 3 * usual THEN 'high' ELSE 'low' END AS direction
FROM u WHERE usual > 0 AND (revenue > 3 * usual OR 3 * revenue < usual)
