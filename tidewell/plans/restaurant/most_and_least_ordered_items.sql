-- Dishes tied for the most and for the fewest purchases.
WITH lines AS (SELECT DISTINCT * FROM order_details),
order_lines AS (
  SELECT l.order_details_id, l.order_id, l.order_date, l.order_time, l.item_id,
         m.menu_item_id, m.item_name, m.category, m.price
  FROM lines l LEFT JOIN menu_items m ON l.item_id = m.menu_item_id
),
pop AS (
  SELECT min(item_name) AS item_name, min(category) AS category, count(*) AS num_purchases
  FROM order_lines GROUP BY lower(rtrim(item_name)), lower(rtrim(category))
),
dishes AS (SELECT * FROM pop WHERE item_name IS NOT NULL)
SELECT 'most' AS which, item_name, category, num_purchases FROM dishes
WHERE num_purchases = (SELECT max(num_purchases) FROM dishes)
UNION ALL
SELECT 'least' AS which, item_name, category, num_purchases FROM dishes
WHERE num_purchases = (SELECT min(num_purchases) FROM dishes)
