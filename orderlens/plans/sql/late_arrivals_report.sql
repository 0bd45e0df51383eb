SELECT strftime(d, '%Y-%m') AS month, COUNT(*) AS n_rows, COUNT(*) FILTER (WHERE lag > 2) AS n_late, CAST(MAX(lag) AS INTEGER) AS max_days_late
FROM (SELECT d, date_diff('day', d, (DATE '1970-01-01' + CAST(floor(epoch_us(landed_at) / 86400000000) AS INTEGER))) AS lag FROM (SELECT CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE) WHEN regexp_full_match(order_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(order_date, '%d/%m/%Y') AS DATE) END AS d, landed_at FROM shop_orders) WHERE d IS NOT NULL)
GROUP BY 1
