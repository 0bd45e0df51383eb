-- Revenue per order month as known at the end of each month in which rows landed.
WITH months AS (
  SELECT DISTINCT date_trunc('month', landed_at AT TIME ZONE 'UTC') AS m FROM shop_orders),
known AS (
  SELECT months.m, o.*, row_number() OVER (PARTITION BY months.m, order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                           customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
  FROM months JOIN shop_orders o ON date_trunc('month', o.landed_at AT TIME ZONE 'UTC') <= months.m
  WHERE order_id IS NOT NULL),
dated AS (
  SELECT m, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM known WHERE rn = 1 AND customer_id IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, strftime(m, '%Y-%m') AS as_of_month, count(*) AS n_orders, CAST(sum(net) AS DOUBLE) AS net_revenue
FROM dated WHERE order_date IS NOT NULL GROUP BY 1, 2
