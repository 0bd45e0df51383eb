-- Recency, frequency and monetary quintile scores per ordering customer.
WITH ols AS (
  SELECT order_id, customer_id, CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS order_date, status, total_amount, discount_pct, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, status DESC NULLS LAST, order_date DESC NULLS LAST,
                                     customer_id DESC NULLS LAST, total_amount DESC NULLS LAST, discount_pct DESC NULLS LAST) AS rn
        FROM shop_orders WHERE order_id IS NOT NULL)
  WHERE rn = 1),
co AS (
  SELECT *, CAST(total_amount AS DECIMAL(18,2)) * (100 - CAST(discount_pct AS DECIMAL(10,4))) * 0.01 AS net
  FROM ols WHERE customer_id IS NOT NULL),
v AS (SELECT customer_id, CAST(DATE '2025-01-01' - MAX(order_date) AS INTEGER) AS recency_days, COUNT(*) AS frequency,
         SUM(COALESCE(net, 0)) AS monetary FROM co WHERE order_date IS NOT NULL GROUP BY customer_id),
s AS (SELECT *, COUNT(*) OVER () AS n,
         row_number() OVER (ORDER BY recency_days DESC, customer_id) AS ri,
         row_number() OVER (ORDER BY frequency ASC, customer_id) AS fi,
         row_number() OVER (ORDER BY monetary ASC, customer_id) AS mi FROM v),
sc AS (SELECT *, CAST(1 + (5 * (ri - 1)) // n AS INTEGER) AS r_score, CAST(1 + (5 * (fi - 1)) // n AS INTEGER) AS f_score,
          CAST(1 + (5 * (mi - 1)) // n AS INTEGER) AS m_score FROM s)
SELECT customer_id, recency_days, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM sc
