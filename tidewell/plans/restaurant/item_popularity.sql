-- Purchases per dish name and category, both compared ignoring case and trailing spaces.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
)
SELECT min(item_name) AS item_name, min(category) AS category, count(*) AS num_purchases
FROM order_lines GROUP BY lower(rtrim(item_name)), lower(rtrim(category))
