-- Items per category in order 440.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
)
SELECT min(category) AS category, count(item_id) AS item_count
FROM order_lines WHERE order_id = 440 GROUP BY lower(rtrim(category))
