-- Named items per day, hour and category.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
)
SELECT order_date, CAST(split_part(order_time, ':', 1) AS INTEGER) AS order_hour,
       min(category) AS category, count(*) AS items
FROM order_lines WHERE item_id IS NOT NULL
GROUP BY order_date, CAST(split_part(order_time, ':', 1) AS INTEGER), lower(rtrim(category))
