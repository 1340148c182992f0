-- Revenue and revenue share per category.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
),
priced AS (SELECT * FROM order_lines WHERE price IS NOT NULL)
SELECT min(category) AS category, count(*) AS lines, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / (SELECT CAST(sum(price) AS DOUBLE) FROM priced) AS share
FROM priced GROUP BY lower(rtrim(category))
