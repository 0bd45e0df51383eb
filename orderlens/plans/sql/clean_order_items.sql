WITH i_clean AS (
  SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, category FROM order_items
  WHERE order_id IS NOT NULL)
SELECT * FROM i_clean
