WITH r_clean AS (
  SELECT return_id, order_id, CASE WHEN regexp_full_match(return_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(return_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(return_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(return_date, '%d/%m/%Y') AS DATE) END AS return_date, reason, refund_amount
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns)
  WHERE order_id IS NOT NULL)
SELECT * FROM r_clean
