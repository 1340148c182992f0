-- Items per category for the five highest-spend orders.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
),
top AS (
  SELECT order_id FROM order_lines GROUP BY order_id
  ORDER BY sum(price) DESC NULLS LAST, order_id LIMIT 5
)
SELECT order_id, min(category) AS category, count(item_id) AS item_count
FROM order_lines WHERE order_id IN (SELECT order_id FROM top)
GROUP BY order_id, lower(rtrim(category)) ORDER BY order_id
