-- Final state of the daily stream summary: per order date, distinct orders, lines, named items, spend.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
)
SELECT order_date, count(DISTINCT order_id) AS orders, count(*) AS lines, count(item_id) AS items,
       CAST(coalesce(sum(price), 0) AS DECIMAL(20, 2)) AS spend
FROM order_lines GROUP BY order_date
