-- Words of free-text return reasons, with the returns that hold them and their refunds.
WITH c AS (
  SELECT substr(reason, instr(reason, ':') + 1) AS comment, CAST(refund_amount AS DECIMAL(18,2)) AS refund
  FROM (SELECT DISTINCT return_id, order_id, return_date, reason, refund_amount FROM order_returns WHERE order_id IS NOT NULL)
  WHERE lower(regexp_replace(reason, '^\s+', '')) LIKE 'other:%'),
w AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(comment, '[\p{L}\p{M}]+'), lambda x: lower(x)))) AS word, refund FROM c)
SELECT word, COUNT(*) AS n_comments, CAST(COALESCE(SUM(refund), 0) AS DOUBLE) AS refund_total FROM w GROUP BY word
