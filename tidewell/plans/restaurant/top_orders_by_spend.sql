-- Five orders with the largest spend, NULL spend last, ties by order id.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
)
SELECT order_id, CAST(sum(price) AS DECIMAL(20, 2)) AS total_spend
FROM order_lines GROUP BY order_id
ORDER BY total_spend DESC NULLS LAST, order_id LIMIT 5
