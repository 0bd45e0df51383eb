-- Latest landed version of each customer id, tier lower-cased and signup date parsed.
WITH cc AS (
  SELECT customer_id, CASE WHEN regexp_full_match(signup_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(signup_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(signup_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(signup_date, '%d/%m/%Y') AS DATE) END AS signup_date, country, lower(customer_tier) AS customer_tier, email, landed_at
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, customer_tier DESC NULLS LAST,
                                     signup_date DESC NULLS LAST, country DESC NULLS LAST, email DESC NULLS LAST) AS rn
        FROM customers WHERE customer_id IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM cc
